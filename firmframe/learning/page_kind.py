"""Classify HTML as a profile, search, access wall or error page, using manually labelled examples.

The URL check misses access walls served without a redirect and cannot detect error pages.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, struct

from firmframe.learning.word_model import WordModel, tokenize_words
from firmframe.operators.frames import sum_where
from firmframe.operators.joins import prefilter


def is_held_out() -> Column:
    """Flag the 20% of pages that are held out from training for evaluation."""
    return col("page_id") % 5 == 0


def train(captures: DataFrame, labels: DataFrame) -> WordModel:
    """Train on the labelled captures that are not held out, using each page's most frequent label."""
    majority_labels = (
        _count_labels(labels.filter(~is_held_out()))
        .groupBy("page_id")
        .agg(max_by("kind", struct("n_labels", "kind")).alias("answer"))
    )
    pages = _tokenize_captures(
        prefilter(captures, majority_labels, "page_id")
    ).dropDuplicates(["page_id"])
    return WordModel.fit(pages.join(majority_labels, "page_id"))


def classify(captures: DataFrame, model: WordModel) -> DataFrame:
    """Return ``predicted_kind`` for every capture."""
    predictions = model.predict(_tokenize_captures(captures), "predicted_kind")
    return predictions.select(
        "page_id", is_held_out().alias("held_out"), "predicted_kind"
    )


def compute_accuracy_by_kind(predictions: DataFrame, labels: DataFrame) -> DataFrame:
    """For each kind, return the held-out label count and the fraction that match the prediction."""
    n_correct = sum_where("n_labels", col("kind") == col("predicted_kind"))
    return (
        _count_labels(labels)
        .join(predictions.filter("held_out"), "page_id")
        .groupBy("kind")
        .agg(
            F.sum("n_labels").alias("n_labels"),
            (n_correct / F.sum("n_labels")).alias("agreement"),
        )
    )


def _count_labels(labels: DataFrame) -> DataFrame:
    return labels.dropna().groupBy("page_id", "kind").agg(count("*").alias("n_labels"))


def _tokenize_captures(captures: DataFrame) -> DataFrame:
    # Keep the markup: tag and class names are as informative as the page text.
    return captures.select("page_id", tokenize_words(captures.html).alias("words"))
