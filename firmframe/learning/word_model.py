"""A bag-of-words text classifier."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    col,
    explode,
    lit,
    log,
    log1p,
    lower,
    pmod,
    struct,
    transform,
    when,
)

from firmframe.functions.text import all_matches, null_to_empty
from firmframe.operators.sizing import broadcast_if_fits
from firmframe.sources.workspace import materialize, materialize_measured, release

# Feature hashing bounds the model size without dropping any words.
_N_HASH_BUCKETS = 1 << 22

# A feature present in every text. It counts the examples and holds each class's bias term.
_BIAS_FEATURE = -1

# Pseudo-count per word, split across classes in proportion to their size. With an equal split,
# the many absent words would outweigh the words that indicate a rare class.
_SMOOTHING = 5.0

# Shuffling every word of every text costs far more than a large broadcast.
_MAX_BROADCAST_BYTES = 64 << 20


def tokenize_words(text: Column) -> Column:
    """Split text into lowercase words. Null text yields an empty array."""
    return all_matches(lower(null_to_empty(text)), r"\p{L}+")


@dataclass(frozen=True)
class WordModel:
    """Bernoulli naive Bayes over a ``words`` column.

    The model is a table of hashed feature (``slot``), class label (``answer``) and weight (``gain``).
    Training counts words per class in a single pass, regardless of dataset size, and is robust to a few
    mislabelled examples. Without training data the table is empty and predictions are null.
    """

    gains: DataFrame

    @classmethod
    def fit(cls, examples: DataFrame) -> "WordModel":
        """Fit the model on rows with ``words`` and an ``answer`` label."""
        count = col("count")
        class_size = col("size")
        is_word = col("slot") != _BIAS_FEATURE
        counts = (
            examples.select("answer", _explode_hashed_features())
            .groupBy("slot", "answer")
            .count()
        )
        counts, n_examples = materialize_measured(counts, F.sum(when(~is_word, count)))
        class_sizes = materialize(
            counts.filter(~is_word).select("answer", count.alias("size"))
        )

        pseudo_count = _SMOOTHING * class_size / (n_examples or 1)
        # Both log-likelihoods are relative to a word unseen in the class, a baseline shared by all classes.
        log_present = log1p(count / pseudo_count)
        log_absent = log1p(-count / (class_size + pseudo_count))
        feature_stats = counts.join(broadcast_if_fits(class_sizes), "answer")
        word_weights = feature_stats.filter(is_word).select(
            "slot", "answer", log_present - log_absent
        )
        biases = feature_stats.groupBy(lit(_BIAS_FEATURE).alias("slot"), "answer").agg(
            F.sum(when(is_word, log_absent).otherwise(log(class_size)))
        )
        weights = word_weights.union(biases).toDF("slot", "answer", "gain")
        # Fixed-point weights make sums order-independent, so identical texts get identical predictions.
        model = cls(
            materialize(
                weights.withColumn("gain", F.round(weights.gain * 1e6).cast("long"))
            )
        )
        release(counts, class_sizes)
        return model

    @classmethod
    def load(cls, path: str) -> "WordModel":
        return cls(SparkSession.active().read.parquet(path))

    def save(self, path: str) -> None:
        self.gains.write.parquet(path)

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Replace ``words`` with the most likely class. Rows equal in all other columns are merged."""
        key_cols = [column for column in df.columns if column != "words"]
        if self.gains.isEmpty():
            return df.select(
                *key_cols, lit(None).cast("string").alias(output_col)
            ).distinct()
        return (
            df.select(*key_cols, _explode_hashed_features())
            .join(broadcast_if_fits(self.gains, _MAX_BROADCAST_BYTES), "slot")
            .groupBy(*key_cols, "answer")
            .agg(F.sum("gain").alias("score"))
            .groupBy(*key_cols)
            .agg(F.max(struct("score", "answer")).answer.alias(output_col))
        )


def _explode_hashed_features() -> Column:
    buckets = transform("words", lambda word: pmod(F.hash(word), lit(_N_HASH_BUCKETS)))
    return explode(array_distinct(array_append(buckets, _BIAS_FEATURE))).alias("slot")
