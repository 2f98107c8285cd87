"""Jobs that train a model, score every row and evaluate the model on held-out rows.

Each job overwrites ``model``, ``predictions`` and ``evaluation`` in its output directory.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from firmframe.learning import company_models, linkage, page_kind
from firmframe.learning.word_model import WordModel
from firmframe.sources.folders import Location, replace_table
from firmframe.sources.workspace import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingResult:
    predictions: DataFrame
    evaluation: DataFrame


def classify_page_kind(
    captures: DataFrame, labels: DataFrame, output_dir: str
) -> TrainingResult:
    """Train and apply the page classifier. Reload with ``WordModel.load`` for ``page_kind.classify``."""
    model = page_kind.train(captures, labels)
    predictions = page_kind.classify(captures, model)
    return _save_training_outputs(
        output_dir,
        model,
        predictions,
        lambda df: page_kind.compute_accuracy_by_kind(df, labels),
    )


def predict_sector(companies: DataFrame, output_dir: str) -> TrainingResult:
    """Train and apply the sector classifier.

    Reload it with ``WordModel.load`` for ``company_models.predict_sector``.
    """
    companies = materialize(companies.select("pib", "naziv", "sector"))
    model = company_models.train_sector_model(companies)
    predictions = company_models.predict_sector(companies, model)
    return _save_training_outputs(
        output_dir, model, predictions, company_models.sector_accuracy
    )


def estimate_revenue(companies: DataFrame, output_dir: str) -> TrainingResult:
    """Train and apply the revenue model.

    Reload it with ``PipelineModel.load`` for ``company_models.estimate_revenue``.
    """
    companies = materialize(
        companies.select("pib", "employees", "sector", "grad", "revenue")
    )
    model = company_models.train_revenue_model(companies)
    predictions = company_models.estimate_revenue(companies, model)
    return _save_training_outputs(
        output_dir, model, predictions, company_models.revenue_error
    )


def link_unkeyed_records(cleaned_df: DataFrame, output_dir: str) -> TrainingResult:
    """Train and apply the record linkage model, a match key table as large as the register."""
    predictions = linkage.link(
        cleaned_df, replace_table(linkage.train(cleaned_df), f"{output_dir}/model")
    )
    return _save_training_outputs(
        output_dir,
        None,
        predictions,
        lambda df: linkage.compute_precision_recall(df, cleaned_df),
    )


def segment_companies(companies: DataFrame, output_dir: str) -> DataFrame:
    """Write and return each company's segment. The model is a table of segment centroids and sizes."""
    assignments, segments = company_models.segment_companies(companies)
    replace_table(segments, f"{output_dir}/model")
    return replace_table(assignments, f"{output_dir}/predictions")


def _save_training_outputs(
    output_dir: str,
    model: PipelineModel | WordModel | None,
    predictions: DataFrame,
    evaluate: Callable[[DataFrame], DataFrame],
) -> TrainingResult:
    if model is not None:
        Location(predictions.sparkSession, f"{output_dir}/model").replace(model.save)
    saved_predictions = replace_table(predictions, f"{output_dir}/predictions")
    evaluation = replace_table(evaluate(saved_predictions), f"{output_dir}/evaluation")
    if log.isEnabledFor(logging.INFO):
        log.info("Held-out evaluation in %s: %s", output_dir, evaluation.take(20))
    return TrainingResult(saved_predictions, evaluation)
