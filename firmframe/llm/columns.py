"""Document column expressions shared by several operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    make_valid_utf8,
    struct,
    when,
    xxhash64,
)

DOCUMENT_KEY_TYPE = "struct<doc_id: long, content: long>"


def sanitized_text() -> Column:
    """Return ``text`` with null replaced by an empty string and invalid UTF-8 replaced by U+FFFD."""
    return coalesce(make_valid_utf8("text"), lit(""))


def document_key(*content_cols: Column | str) -> Column:
    """Build a join key that distinguishes rows even when ``doc_id`` is null or duplicated."""
    # Match the key's stored type, so that joins need no cast and can reuse an existing partitioning.
    return struct("doc_id", xxhash64(*content_cols)).cast(DOCUMENT_KEY_TYPE)


def unpack_with_text(docs: DataFrame, text: Column) -> DataFrame:
    """Flatten the ``document`` struct, replacing its text and updating ``n_chars`` if present."""
    document = col("document").withField("text", text)
    if "n_chars" in docs.schema["document"].dataType.names:
        n_chars = when(text != col("document.text"), length(text)).otherwise(
            col("document.n_chars")
        )
        document = document.withField("n_chars", n_chars)
    return docs.select(document.alias("document")).select("document.*")
