"""Count tokens per document without a shuffle or transferring token IDs."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, lit, octet_length

from firmframe.llm.arrays import slice_texts_by_bytes
from firmframe.llm.columns import sanitized_text
from firmframe.llm.tokenizing import LOOKUP_BYTES, broadcast_encoder


def with_token_counts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` for ``text``, replacing existing columns with those names.

    An Arrow UDF slices Spark's batches by byte size, splits texts at safe boundaries and returns only
    the counts. No BOS, EOS or other special tokens are added, and nothing is truncated. Null and empty
    texts have counts of 0. All input rows are preserved, including duplicates.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_file)

    @arrow_udf("long")
    def count_tokens(texts: pa.Array) -> pa.Array:
        counts = [
            get_encoder().count(texts[chunk])
            for chunk in slice_texts_by_bytes(texts, LOOKUP_BYTES)
        ]
        return pa.array(np.concatenate(counts))

    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    return docs.withColumns(
        {"n_bytes": n_bytes, "n_tokens": count_tokens(sanitized_text())}
    )
