"""Record linkage: match records with a missing or invalid tax ID to a company.

Each record yields match keys (the ``clue`` column), such as its name or phone. The model is a lookup
table from each key to its most frequent company and a confidence score. Records are joined to it by
key and never compared pairwise, so a phone shared by a million records takes only one model row.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    lit,
    lower,
    max_by,
    product,
    struct,
    try_divide,
    upper,
)

from firmframe.functions.cleaning import (
    is_valid_pib,
    name_key,
    padded_activity_code,
    parse_revenue,
)
from firmframe.functions.contacts import uniform_email, uniform_phone
from firmframe.functions.text import empty_to_null, first_match
from firmframe.operators.joins import salted_join
from firmframe.sources.workspace import materialize

MIN_CONFIDENCE = 0.5


def is_held_out() -> Column:
    """Flag the 10% of records with a valid tax ID that are held out for evaluation."""
    return is_valid_pib(col("pib")) & (col("row_id") % 10 == 0)


def is_training() -> Column:
    return is_valid_pib(col("pib")) & ~is_held_out()


def train(cleaned_df: DataFrame) -> DataFrame:
    """Return one row per match key, with its most frequent ``owner`` and a ``trust`` score from 0 to 1.

    ``trust`` is the owner's share of the key's records, times the learned reliability of the key
    type: how often two records with the same key belong to the same company, averaged over keys.
    """
    n = col("count")
    key_stats = materialize(
        _build_match_keys(cleaned_df.filter(is_training()), "pib")
        .groupBy("kind", "clue", "pib")
        .count()
        .groupBy("kind", "clue")
        .agg(
            max_by("pib", struct(n, "pib")).alias("owner"),
            (F.max(n) / F.sum(n)).alias("share"),
            try_divide(F.sum(n * (n - 1.0)), F.sum(n) * (F.sum(n) - 1.0)).alias(
                "agreement"
            ),
        )
    )
    # Laplace smoothing keeps every reliability strictly between 0 and 1.
    reliability = (coalesce(F.sum("agreement"), lit(0)) + 1) / (count("agreement") + 2)
    reliability_by_kind = key_stats.groupBy("kind").agg(
        F.round(reliability, 9).alias("reliability")
    )
    trust = col("share") * col("reliability")
    # Safe to broadcast: one row per key type, and the types are fixed in _build_match_keys.
    return key_stats.join(broadcast(reliability_by_kind), "kind").select(
        "clue", "owner", trust.alias("trust")
    )


def link(
    cleaned_df: DataFrame, model: DataFrame, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Return ``predicted_pib`` for every non-training record, or null if below ``min_confidence``.

    A company's confidence is the probability that at least one of its key matches is correct (noisy-OR).
    """
    query_df = cleaned_df.filter(~is_training())
    confidence = F.round(1 - product(1 - col("trust")), 12).alias("confidence")
    best_matches = (
        salted_join(
            materialize(_build_match_keys(query_df, "row_id")),
            model,
            "clue",
            spread_by=["row_id"],
        )
        .groupBy("row_id", "owner")
        .agg(confidence)
        .filter(col("confidence") >= min_confidence)
        .groupBy("row_id")
        .agg(max_by("owner", struct("confidence", "owner")).alias("predicted_pib"))
    )
    return query_df.select("row_id", is_held_out().alias("held_out")).join(
        best_matches, "row_id", "left"
    )


def compute_precision_recall(
    predictions: DataFrame, cleaned_df: DataFrame
) -> DataFrame:
    """Compute held-out precision and recall. Recall only counts records of companies seen in training."""
    train_pibs = (
        cleaned_df.filter(is_training())
        .select("pib", lit(True).alias("trained"))
        .distinct()
    )
    n_correct = count_if(col("pib") == col("predicted_pib"))
    ground_truth = cleaned_df.filter(is_held_out()).select("row_id", "pib")
    return (
        salted_join(ground_truth, train_pibs, "pib", spread_by=["row_id"], how="left")
        .join(predictions, "row_id")
        .agg(
            count("*").alias("n_held_out"),
            try_divide(n_correct, count("predicted_pib")).alias("precision"),
            try_divide(n_correct, count("trained")).alias("recall"),
        )
    )


def _build_match_keys(cleaned_df: DataFrame, id_col: str) -> DataFrame:
    """Return one row per record and match key. The later key types tolerate name or legal form changes."""
    name = empty_to_null(name_key(cleaned_df.naziv))
    code = padded_activity_code(cleaned_df.kd)
    first_word = first_match(upper("naziv"), r"\p{L}{4,}")

    def composite_key(first: Column, second: Column) -> Column:
        return concat(first, lit("|"), second)

    key_exprs = {
        "name": name,
        "email": uniform_email(cleaned_df.email),
        "phone": uniform_phone(cleaned_df.telefon),
        "site": first_match(lower("web"), r"\A\s*(?:https?://)?(?:www\.)?([^/\s]+)", 1),
        "word_and_code": composite_key(first_word, code),
        "word_and_city": composite_key(first_word, cleaned_df.grad),
        "revenue_and_code": composite_key(
            parse_revenue(cleaned_df.prihod).cast("string"), code
        ),
    }
    wide_df = cleaned_df.select(
        id_col, *(expr.alias(kind) for kind, expr in key_exprs.items())
    )
    long_df = wide_df.unpivot(id_col, None, "kind", "value").dropna(subset="value")
    return long_df.select(
        id_col, "kind", composite_key(long_df.kind, long_df.value).alias("clue")
    )
