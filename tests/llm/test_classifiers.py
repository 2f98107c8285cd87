import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, greatest, lit, when, xxhash64

from firmframe.llm import queries
from firmframe.llm.language_id import (
    fit_language_model,
    filter_by_language_score,
    with_language,
)
from firmframe.llm.quality import fit_quality_model, with_quality
from firmframe.llm.sampling import bounded_sample
from firmframe.llm.weak_labels import ABSTAIN, fit_label_model
from tests.llm.corpora import (
    documents,
    prose,
    read_stored_rows,
    with_conflicting_columns,
    generate_words,
)
from tests.support import collect_rows

LANGUAGES = ("de", "en", "sr")


def junk(seed):
    """Generate intentionally corrupted test text, using one of four patterns chosen by the seed."""
    words = generate_words(seed, 120)
    all_caps = " ".join(f"{word.upper()}!!" for word in words)
    return (all_caps, " | ".join(words), f"{words[0]} " * 120, "### ".join(words))[
        seed % 4
    ]


@pytest.fixture(scope="module")
def language_model(spark):
    labelled = [
        {"lang": lang, "text": prose(seed, lang=lang)}
        for lang in LANGUAGES
        for seed in range(10)
    ]
    edge_cases = [
        {"lang": None, "text": "字 字"},
        {"lang": "xx", "text": None},
        {"lang": "yy", "text": "12 34"},
    ]
    return fit_language_model(
        with_conflicting_columns(documents(spark, *labelled, *edge_cases))
    )


def test_bounded_sample_respects_budget_and_keeps_small_strata(spark):
    df = spark.range(20_000).withColumn(
        "stratum", when(col("id") < 5, "rare").otherwise("hot")
    )
    sample = bounded_sample(df, xxhash64("id"), lit(10), 20_000, col("stratum"))
    sizes = dict(collect_rows(sample.groupBy("stratum").count()))
    assert sizes["rare"] == 5 and 900 < sizes["hot"] <= 1000


def test_duplicates_do_not_exhaust_sample_budget(spark):
    df = spark.range(3000).select(greatest(col("id") - 1000, lit(0)).alias("n"))
    sample = bounded_sample(df, col("n") * 2**50, lit(1), 100)
    assert 90 < sample.distinct().count() <= 100


def test_unseen_words_back_off_to_shorter_ngrams(spark, language_model):
    cases = [
        (prose(99, lang="sr").upper(), "sr"),
        ("keitungschberichpf", "de"),
        ("ъъћъъ", "sr"),
        (prose(98, 100_000), "en"),
        (prose(97, 50) + " " + prose(97, 5000, "de"), "de"),
        ("字", "de"),
        (None, "und"),
        ("", "und"),
        ("12 + 3 \u0301", "und"),
    ]
    docs = with_conflicting_columns(documents(spark, *(text for text, _ in cases)))
    predictions = collect_rows(
        with_language(docs, language_model), "doc_id", "lang_pred", "score"
    )
    assert language_model.languages == list(LANGUAGES)
    assert [lang for _, lang, _ in predictions] == [lang for _, lang in cases]
    assert [0.9 < score <= 1 for _, _, score in predictions[:5]] == [True] * 5
    assert [score for _, _, score in predictions[5:]] == [0] * 4
    filtered_df = filter_by_language_score(docs, language_model)
    assert filtered_df.dtypes == docs.dtypes and collect_rows(
        filtered_df, "doc_id"
    ) == [(n,) for n in range(5)]


def test_language_is_undetermined_without_labels(spark):
    docs = documents(spark, {"lang": None, "text": "words"})
    assert collect_rows(
        with_language(docs, fit_language_model(docs)), "lang_pred", "score"
    ) == [("und", 0.0)]


def test_language_filter_without_labels_drops_only_texts_with_no_letters(spark):
    docs = documents(
        spark,
        *({"lang": None, "text": text} for text in ("words", "字", None, "", "1 + 2")),
    )
    assert (
        collect_rows(filter_by_language_score(docs, fit_language_model(docs)))
        == collect_rows(docs)[:2]
    )


def test_language_id_accuracy_on_held_out_documents(spark, data_dir):
    labels = {
        doc["doc_id"]: doc["lang"] for doc in read_stored_rows(data_dir, "documents")
    }
    predictions = collect_rows(queries.identify_languages(spark, data_dir))
    assert [row[:2] for row in predictions] == [
        (n, zlib.crc32(str(n).encode()) % 5 == 0) for n in sorted(labels)
    ]
    assert (
        np.mean(
            [
                lang == labels[doc_id]
                for doc_id, held_out, lang, _ in predictions
                if held_out
            ]
        )
        > 0.95
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    held_out = [zlib.crc32(str(n).encode()) % 5 == 0 for n in range(30)]
    docs = (
        {"lang": lang, "text": prose(1, lang=lang)}
        for lang in np.where(held_out, "de", "en").tolist()
    )
    documents(spark, *docs).write.parquet(str(tmp_path / "documents.parquet"))
    assert set(
        collect_rows(queries.identify_languages(spark, str(tmp_path)), "lang_pred")
    ) == {("en",)}


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.75, 0.65, 0.55])
    true_labels = rng.random((50_000, 1)) < 0.7
    is_correct = rng.random((50_000, 5)) < accuracies
    abstains = rng.random((50_000, 5)) < 0.3
    votes = np.where(abstains, ABSTAIN, true_labels == is_correct)
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies() == pytest.approx(accuracies, abs=0.02)
    assert model.class_shares == pytest.approx([0.3, 0.7], abs=0.02)


def test_quality_model_classifies_unseen_texts_and_edge_cases(spark):
    model = fit_quality_model(
        documents(spark, None, "", *map(prose, range(200)), *map(junk, range(40)))
    )
    high_quality = [prose(900), prose(900), prose(901, 3000)]
    low_quality = [None, "", " \n", "x " * 500_000, *map(junk, range(90, 94))]
    docs = with_conflicting_columns(documents(spark, *high_quality, *low_quality))
    predictions = collect_rows(
        with_quality(docs, model), "doc_id", "keep", "quality_score"
    )
    assert [keep for _, keep, _ in predictions] == [True] * len(high_quality) + [
        False
    ] * len(low_quality)
    assert predictions[0][2] == predictions[1][2] and predictions[3][2] == 0


def test_quality_predictions_match_held_out_manual_labels(spark, data_dir):
    predictions = dict(
        collect_rows(queries.score_quality(spark, data_dir), "doc_id", "keep")
    )
    for quality, min_recall in ((1, 0.99), (0, 0.9)):
        doc_ids = [
            label["doc_id"]
            for label in read_stored_rows(data_dir, "labels")
            if label["quality"] == quality
        ]
        assert (
            np.mean([predictions[doc_id] == quality for doc_id in doc_ids])
            >= min_recall
        )
