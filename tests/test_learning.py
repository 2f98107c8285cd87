"""Test model quality on holdout sets from the large dataset and model behaviour on synthetic rows."""

from collections import Counter
from datetime import date
from decimal import Decimal

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from firmframe.jobs import training
from firmframe.learning import company_models, linkage, page_kind, rule_induction
from firmframe.learning.word_model import WordModel
from firmframe.operators.cleaning import clean_results
from firmframe.operators.companies import get_valid_company_records
from firmframe.operators.market import build_typed_companies
from firmframe.plans import models
from firmframe.schemas import PROFILE_FIELDS
from firmframe.sources.tables import read_table
from firmframe.sources.workspace import materialize
from tests.support import (
    at,
    captures,
    create_df,
    make_profile_capture,
    result_rows,
    collect_rows,
)

TYPED_COMPANY_SCHEMA = "pib string, naziv string, sector string, grad string, revenue decimal(18,2), employees int"


@pytest.fixture(scope="module")
def typed(spark, large_data_dir):
    records = get_valid_company_records(
        read_table(spark, large_data_dir, "result_rows")
    )
    return materialize(
        build_typed_companies(
            records, read_table(spark, large_data_dir, "activity_codes")
        )
    )


def test_page_kind_predictions_match_holdout_labels(spark, large_data_dir, tmp_path):
    pages = read_table(spark, large_data_dir, "page_captures")
    labels = read_table(spark, large_data_dir, "page_labels")
    result = training.classify_page_kind(pages, labels, str(tmp_path))
    assert collect_rows(result.predictions, "page_id") == collect_rows(
        pages.select("page_id").distinct()
    )

    predictions = dict(
        collect_rows(result.predictions.where("held_out"), "page_id", "predicted_kind")
    )
    label_pairs = [
        (label, predictions[page_id])
        for page_id, label in collect_rows(labels.dropna())
        if page_id in predictions
    ]
    wall_recall = np.mean(
        [prediction == "wall" for label, prediction in label_pairs if label == "wall"]
    )
    assert np.mean([label == prediction for label, prediction in label_pairs]) >= 0.9
    assert wall_recall >= 0.75
    assert dict(collect_rows(result.evaluation, "kind", "agreement"))[
        "wall"
    ] == pytest.approx(wall_recall)

    new_predictions = page_kind.classify(
        captures(spark, make_profile_capture("a", None)),
        WordModel.load(f"{tmp_path}/model"),
    )
    assert collect_rows(new_predictions, "predicted_kind") == [("error",)]


def test_rare_word_determines_prediction_among_many_common_words(spark):
    common_words = [f"w{n}" for n in range(25_000)]
    examples = [(common_words, label) for label in "abc" for _ in range(3)]
    examples[3] = ([*common_words, "telling"], "b")
    model = WordModel.fit(
        create_df(spark, "words array<string>, answer string", examples)
    )
    test_df = create_df(
        spark, "id int, words array<string>", [(1, ["w1", "telling"]), (2, ["w1"])]
    )
    assert collect_rows(model.predict(test_df, "answer")) == [(1, "b"), (2, "c")]


def test_revenue_model_learns_separate_weight_per_city(spark):
    revenues = [100 * (1 + n % 7) for n in range(600)]
    companies = [
        {"pib": f"{n:03}1", "grad": str(n), "revenue": Decimal(r)}
        for n, r in enumerate(revenues)
    ]
    companies_df = create_df(spark, TYPED_COMPANY_SCHEMA, companies)
    predictions = company_models.estimate_revenue(
        companies_df, company_models.train_revenue_model(companies_df)
    )
    estimates = [
        estimate
        for _, estimate in sorted(
            set(collect_rows(predictions, "revenue", "estimated_revenue"))
        )
    ]
    assert len(estimates) == 7 and estimates == sorted(set(estimates))


@pytest.mark.parametrize(
    ("labelled", "expected"), [([], None), ([(1, "profile")], "profile")]
)
def test_training_excludes_holdout_labels_and_labels_without_captures(
    spark, labelled, expected
):
    pages = captures(
        spark,
        make_profile_capture("a", None),
        make_profile_capture("b", "<form>", page_id=5),
    )
    labels = create_df(
        spark, "page_labels", [(5, "wall"), (7, "error"), (1, None), *labelled]
    )
    predictions = page_kind.classify(pages, page_kind.train(pages, labels))
    assert collect_rows(predictions) == [(1, False, expected), (5, True, expected)]


def test_sector_model_outperforms_majority_class_baseline(typed, tmp_path):
    result = training.predict_sector(typed, str(tmp_path))
    labelled_rows = collect_rows(
        result.predictions.dropna(), "held_out", "sector", "predicted_sector"
    )
    ((majority_sector, _),) = Counter(
        sector for is_holdout, sector, _ in labelled_rows if not is_holdout
    ).most_common(1)
    accuracy = np.mean(
        [
            sector == prediction
            for is_holdout, sector, prediction in labelled_rows
            if is_holdout
        ]
    )
    baseline = np.mean(
        [
            sector == majority_sector
            for is_holdout, sector, _ in labelled_rows
            if is_holdout
        ]
    )
    assert accuracy >= baseline + 0.25
    assert collect_rows(result.evaluation)[0][1:] == pytest.approx((accuracy, baseline))


def test_revenue_model_outperforms_median_baseline(spark, typed, tmp_path):
    result = training.estimate_revenue(typed, str(tmp_path))
    labelled_pdf = (
        result.predictions.where("revenue > 0").toPandas().astype({"revenue": float})
    )
    holdout_pdf = labelled_pdf[labelled_pdf.held_out]
    error = np.log(holdout_pdf.estimated_revenue / holdout_pdf.revenue).abs().median()
    baseline = (
        np.log(
            labelled_pdf.revenue[~labelled_pdf.held_out].median() / holdout_pdf.revenue
        )
        .abs()
        .median()
    )
    assert error <= 0.75 * baseline
    assert collect_rows(result.evaluation)[0][1:] == pytest.approx(
        (error, baseline), rel=0.02
    )

    edge_cases = create_df(
        spark,
        TYPED_COMPANY_SCHEMA,
        [{"pib": "1"}, {"pib": "2", "grad": "?", "employees": 999_999_999}],
    )
    new_predictions = company_models.estimate_revenue(
        edge_cases, PipelineModel.load(f"{tmp_path}/model")
    )
    assert all(
        0 < estimate < np.inf
        for (estimate,) in collect_rows(new_predictions, "estimated_revenue")
    )


@pytest.mark.parametrize(("revenue", "expected"), [(0, None), (70, pytest.approx(70))])
def test_training_excludes_holdout_revenues(spark, revenue, expected):
    companies = [
        {"pib": "1", "revenue": Decimal(revenue)},
        {"pib": "5", "revenue": Decimal(900)},
    ]
    companies_df = create_df(spark, TYPED_COMPANY_SCHEMA, companies)
    predictions = company_models.estimate_revenue(
        companies_df, company_models.train_revenue_model(companies_df)
    )
    assert collect_rows(predictions, "estimated_revenue") == [(expected,), (expected,)]


def test_segments_are_compact_and_numbered_by_revenue(spark, typed, tmp_path):
    assignments = training.segment_companies(typed, str(tmp_path)).toPandas()
    points = assignments[["log_revenue", "log_employees"]]
    centroids = points.groupby(assignments.segment).mean()
    squared_distances = ((points.values[:, None] - centroids.values) ** 2).sum(axis=2)
    assigned_squared_distances = squared_distances[
        np.arange(len(points)), assignments.segment - 1
    ]
    assert list(centroids.index) == [1, 2, 3, 4, 5, 6]
    assert centroids.log_revenue.is_monotonic_increasing
    assert np.mean(assigned_squared_distances <= squared_distances.min(axis=1)) >= 0.95
    assert (
        assigned_squared_distances.sum()
        <= 0.3 * ((points - points.mean()) ** 2).values.sum()
    )
    saved_model = np.array(collect_rows(spark.read.parquet(f"{tmp_path}/model")))
    assert saved_model[:, 1:3] == pytest.approx(centroids.values)
    assert saved_model[:, 3].sum() == len(points)


def test_segmentation_with_fewer_points_than_segments(spark):
    sizes = [(1000, 5), (10, 0), (1000, 5), (0, 1), (10, None)]
    companies = [
        (str(n), None, None, None, Decimal(r), e) for n, (r, e) in enumerate(sizes)
    ]
    assignments, _ = company_models.segment_companies(
        create_df(spark, TYPED_COMPANY_SCHEMA, companies)
    )
    assert collect_rows(assignments, "pib", "segment") == [("0", 2), ("1", 1), ("2", 2)]


def test_record_linkage_meets_holdout_precision_and_recall_thresholds(
    spark, large_data_dir, tmp_path
):
    cleaned_df = clean_results(read_table(spark, large_data_dir, "result_rows"))
    result = training.link_unkeyed_records(cleaned_df, str(tmp_path))
    ground_truth = dict(collect_rows(cleaned_df, "row_id", "pib"))
    training_pibs = {pib for row_id, pib in ground_truth.items() if row_id % 10}
    holdout_rows = collect_rows(
        result.predictions.where("held_out"), "row_id", "predicted_pib"
    )
    precision = np.mean(
        [
            ground_truth[row_id] == prediction
            for row_id, prediction in holdout_rows
            if prediction
        ]
    )
    recall = np.mean(
        [
            ground_truth[row_id] == prediction
            for row_id, prediction in holdout_rows
            if ground_truth[row_id] in training_pibs
        ]
    )
    assert precision >= 0.88
    assert recall >= 0.8
    assert collect_rows(result.evaluation)[0][1:] == pytest.approx((precision, recall))


def test_record_linkage_returns_null_without_unambiguous_match(spark):
    results = result_rows(
        spark,
        {"pib": "1", "naziv": "Čelik DOO", "telefon": "067 111 222"},
        *({"pib": pib, "naziv": "Registracija", "kd": "2025"} for pib in "2345"),
        {"pib": "?", "naziv": "CELIK d.o.o.", "telefon": "67111222.0"},
        {"naziv": "Registracija", "kd": "2025"},
        {},
        {"pib": "6", "naziv": "Seen only when held out", "row_id": 10},
    )
    cleaned_df = clean_results(results)
    assert collect_rows(linkage.link(cleaned_df, linkage.train(cleaned_df))) == [
        (6, False, "00000001"),
        (7, False, None),
        (8, False, None),
        (10, True, None),
    ]


def test_proposes_extraction_rule_for_new_layout(spark):
    old_layout = '<div class="qanda-body">Ukupan prihod <span class="text-bold">{n}.000,50</span></div>'
    new_layout = '<dl><dt>Dobit</dt><dd class="v">7,00</dd><dt>Promet</dt><dd class="v">{n}.000,50</dd></dl>'
    capture_rows = [
        make_profile_capture(
            n,
            f"<p>PIB: 0400000{n}</p>\n" + layout.format(n=n),
            captured_at=at(days=day),
        )
        for n in range(1, 5)
        for day, layout in enumerate([old_layout, new_layout, new_layout])
    ]
    known_records = result_rows(
        spark, *({"pib": f"400000{n}", "prihod": f"{n}000.5"} for n in range(1, 4))
    )
    learned_rules = rule_induction.learn_extraction_rules(
        captures(spark, *capture_rows), get_valid_company_records(known_records)
    )
    assert collect_rows(
        learned_rules,
        "field",
        "selector",
        "label",
        "n_matched",
        "first_day",
        "proposed",
    ) == [
        (
            "prihod",
            "div.qanda-body > span.text-bold",
            "ukupan prihod",
            3,
            date(2025, 3, 1),
            False,
        ),
        ("prihod", "dl > dd.v", "promet", 3, date(2025, 3, 2), True),
    ]


def test_learns_extraction_rules_for_all_profile_fields(spark, data_dir):
    learned_rules = collect_rows(
        models.learn_extraction_rules(spark, data_dir), "field", "proposed"
    )
    assert {field for field, _ in learned_rules} == set(PROFILE_FIELDS)
    assert {field for field, proposed in learned_rules if proposed} >= {
        "prihod",
        "broj_zaposlenih",
        "grad",
    }
