"""Sector classification, revenue regression and size clustering for typed company records."""

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log1p,
    mode,
    percentile_approx,
    right,
    row_number,
    upper,
)

from firmframe.functions.cleaning import fold_letters
from firmframe.learning.word_model import WordModel, tokenize_words
from firmframe.sources.workspace import materialize, materialize_measured

log = logging.getLogger(__name__)

_CATEGORICAL_COLUMNS = ["size_class", "sector", "grad"]
_MAX_ITERATIONS = 300

# Approximate natural logs of the minimum and maximum revenue a record can hold. Predictions are
# clamped to this range so that estimates are positive and finite for any input.
_LOG_REVENUE_RANGE = (-5.0, 37.0)

_CLUSTER_FEATURES = ("log_revenue", "log_employees")


def is_held_out() -> Column:
    """Flag the 20% of companies that are held out from training for evaluation."""
    return right("pib", lit(1)).isin("0", "5")


def train_sector_model(companies: DataFrame) -> WordModel:
    """Train a classifier that predicts the sector from the words in a company name."""
    train_df = companies.filter(~is_held_out()).dropna(subset=["naziv", "sector"])
    return WordModel.fit(
        train_df.select(_tokenize_name(), train_df.sector.alias("answer"))
    )


def predict_sector(companies: DataFrame, model: WordModel) -> DataFrame:
    """Return ``predicted_sector`` for every company with a name."""
    named_companies = companies.dropna(subset="naziv")
    features = named_companies.select(
        "pib", is_held_out().alias("held_out"), "sector", _tokenize_name()
    )
    return model.predict(features, "predicted_sector")


def sector_accuracy(predicted: DataFrame) -> DataFrame:
    """Compute held-out accuracy for the model and a baseline that predicts the training majority class."""
    labelled = predicted.dropna(subset="sector")
    majority_sector = (
        labelled.filter(~labelled.held_out)
        .agg(mode("sector", deterministic=True))
        .scalar()
    )
    return (
        labelled.filter("held_out")
        .withColumn("commonest", majority_sector)
        .agg(
            count("*").alias("n_held_out"),
            avg((col("sector") == col("predicted_sector")).cast("int")).alias(
                "accuracy"
            ),
            avg((col("sector") == col("commonest")).cast("int")).alias(
                "baseline_accuracy"
            ),
        )
    )


def train_revenue_model(companies: DataFrame) -> PipelineModel | None:
    """Regress log revenue on log head count, sector and city; return ``None`` without training data."""
    train_df = _with_revenue_features(
        companies.filter(~is_held_out() & (companies.revenue > 0))
    )
    if train_df.isEmpty():
        return None
    index_cols, one_hot_cols = (
        [f"{name}_{suffix}" for name in _CATEGORICAL_COLUMNS]
        for suffix in ("number", "indicators")
    )
    stages = [
        StringIndexer(
            inputCols=_CATEGORICAL_COLUMNS, outputCols=index_cols, handleInvalid="keep"
        ),
        OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols),
        VectorAssembler(
            inputCols=["log_employees", *one_hot_cols], outputCol="features"
        ),
        LinearRegression(regParam=1e-3, standardization=False),
    ]
    return Pipeline(stages=stages).fit(train_df.withColumn("label", F.log("revenue")))


def estimate_revenue(companies: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Return ``estimated_revenue`` for every company, including those with missing features."""
    df = _with_revenue_features(companies)
    estimate = lit(None).cast("double")
    if model is not None:
        lower_bound, upper_bound = map(lit, _LOG_REVENUE_RANGE)
        estimate = F.round(
            exp(least(greatest("prediction", lower_bound), upper_bound)), 2
        )
        df = model.transform(df)
    return df.select(
        "pib",
        is_held_out().alias("held_out"),
        "revenue",
        estimate.alias("estimated_revenue"),
    )


def revenue_error(estimated: DataFrame) -> DataFrame:
    """Compute the held-out median absolute log error for the model and a training-median baseline."""
    labelled = estimated.filter(estimated.revenue > 0)
    median_log_revenue = (
        labelled.filter(~labelled.held_out)
        .agg(percentile_approx(F.log("revenue"), 0.5))
        .scalar()
    )

    def median_error(log_estimate: Column) -> Column:
        return percentile_approx(F.abs(log_estimate - F.log("revenue")), 0.5)

    return (
        labelled.filter("held_out")
        .withColumn("typical", median_log_revenue)
        .agg(
            count("*").alias("n_held_out"),
            median_error(F.log("estimated_revenue")).alias("median_error"),
            median_error(col("typical")).alias("baseline_error"),
        )
    )


def segment_companies(
    companies: DataFrame, n_segments: int = 6
) -> tuple[DataFrame, DataFrame]:
    """Cluster companies by log revenue and log head count using k-means.

    Returns each company's ``segment``, and each segment's centroid and size. Segments are numbered
    from 1 in ascending order of mean log revenue.
    """
    eligible = companies.filter(
        (companies.revenue > 0) & companies.employees.isNotNull()
    )
    points, n_points = materialize_measured(
        eligible.select("pib", F.log("revenue"), log1p("employees")).toDF(
            "pib", *_CLUSTER_FEATURES
        ),
        count("*"),
    )
    if n_points:
        vectors = points.withColumn(
            "features", array_to_vector(array(*_CLUSTER_FEATURES))
        )
        kmeans = KMeans(
            k=n_segments,
            seed=1,
            maxIter=_MAX_ITERATIONS,
            tol=0.01,
            predictionCol="cluster",
        )
        model = kmeans.fit(vectors)
        if model.summary.numIter == _MAX_ITERATIONS:
            log.warning(
                "The segments had not settled after %d iterations", _MAX_ITERATIONS
            )
        clustered = model.transform(vectors)
    else:
        clustered = points.withColumn("cluster", lit(0))
    centroid_cols = [f"mean_{name}" for name in _CLUSTER_FEATURES]
    # One row per segment, so the unpartitioned window and the broadcast stay small.
    summary = materialize(
        clustered.groupBy("cluster")
        .agg(*map(avg, _CLUSTER_FEATURES), count("*"))
        .toDF("cluster", *centroid_cols, "n_companies")
        .withColumn("segment", row_number().over(Window.orderBy(*centroid_cols)))
    )
    assignments = clustered.join(
        broadcast(summary.select("cluster", "segment")), "cluster"
    )
    return assignments.select("pib", *_CLUSTER_FEATURES, "segment"), summary.select(
        "segment", *centroid_cols, "n_companies"
    )


def _tokenize_name() -> Column:
    return tokenize_words(fold_letters(upper("naziv"))).alias("words")


def _with_revenue_features(companies: DataFrame) -> DataFrame:
    """Add the revenue model's features and fill nulls.

    ``size_class`` allows a non-linear fit and gives a missing head count its own coefficient.
    """
    log_employees = log1p("employees")
    size_class = coalesce(ceil(log_employees).cast("string"), lit("unknown"))
    features = companies.withColumns(
        {"log_employees": log_employees, "size_class": size_class}
    )
    return features.fillna(
        {"log_employees": 0.0, "sector": "unknown", "grad": "unknown"}
    )
