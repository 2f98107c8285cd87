"""Helpers for building small test corpora. All generated text is synthetic."""

import random

import pyarrow.parquet as pq
from pyspark.sql.functions import create_map, lit

from tests.support import create_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
VECTOR_SCHEMA = "vec_id bigint, embedding array<float>"

# Column names that the operators use internally.
_CONFLICTING_COLUMNS = "key document size score spans node row part keep first length offset words a.b".split()

_SYLLABLES = {
    "en": "th he an ing er on ed sh ly wh".split(),
    "de": "sch ung ä ber ö tz keit ü ich pf".split(),
    "sr": "ја ко ни ст ре ће ло ви ша му".split(),
}


def generate_words(seed, count, lang="en"):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def prose(seed, count=120, lang="en"):
    return " ".join(
        word + "." * (i % 11 == 10)
        for i, word in enumerate(generate_words(seed, count, lang))
    )


def documents(spark, *docs):
    """Create a documents DataFrame from texts or dicts of column values. Default IDs start at 0."""
    overrides = [doc if isinstance(doc, dict) else {"text": doc} for doc in docs]
    defaults = (
        {"doc_id": i, "lang": "en", "source": "web"} for i in range(len(overrides))
    )
    rows = [
        default | {"n_chars": len(doc["text"] or "")} | doc
        for default, doc in zip(defaults, overrides)
    ]
    return create_df(spark, DOCUMENT_SCHEMA, rows)


def with_conflicting_columns(df):
    return df.withColumns(
        {name: create_map(lit("extra"), lit(1)) for name in _CONFLICTING_COLUMNS}
    )


def read_stored_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
