"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Every
stage except the last preserves the input schema.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from firmframe.llm import (
    jaccard_join,
    language_id,
    mixing,
    packing,
    queries,
    repeated_text,
)
from firmframe.llm.tokenizing import tokenizer_path
from firmframe.session import build_session
from firmframe.sources.folders import replace_table
from firmframe.sources.tables import table_path
from firmframe.sources.workspace import materialize, release, scratch_tables

# Small enough to catch any passage of 50 typical words, but large enough to ignore common phrases.
_REPEAT_WINDOW_BYTES = 200

# Limits a shard to 32 MB, including token IDs.
_PIECES_PER_SHARD = 4096


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language ID model on the labelled documents and drop texts that match no known language.

    Null texts and texts without letters are dropped. If no document is labelled, all others are kept.
    """
    return language_id.filter_by_language_score(
        docs, language_id.fit_language_model(docs)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each cluster linked by Jaccard similarity >= 0.8 on 5-word shingles.

    Identical rows are deduplicated. Texts without words belong to no cluster and are kept.
    """
    return jaccard_join.drop_near_duplicates(docs, n_words=5, percent=80)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every occurrence of any repeated 200-byte span, and drop documents left blank as a result.

    Null texts, empty texts and texts shorter than the window are unchanged.
    """
    return repeated_text.remove_repeated_spans(docs, _REPEAT_WINDOW_BYTES)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of the total word count.

    A null source is treated as a separate source. Texts without words contribute nothing and are dropped.
    """
    return mixing.apply_mix_plan(
        docs, mixing.plan_source_mix(docs, queries.SOURCE_WEIGHTS)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split every row, including duplicates, into pieces with token IDs and sequence positions.

    Null text is treated as empty. Use ``packing.assemble_sequences`` to concatenate the pieces.
    """
    pieces = packing.tokenize_into_pieces(
        docs, tokenizer_path(queries.PACKING_TOKENIZER)
    )
    return packing.pack_pieces(pieces, shard_pieces=_PIECES_PER_SHARD)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet.

    An empty table passes through every stage and produces an empty result.
    """
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for _, stage in STAGES:
        with scratch_tables() as retain:
            result = retain(materialize(stage(spark, docs, sf_dir)))
        release(docs)
        docs = result
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description="Clean, mix and pack a corpus")
    parser.add_argument("tables", help="folder that holds documents.parquet")
    parser.add_argument("output", help="Parquet table to write the packed pieces to")
    options = parser.parse_args()
    replace_table(run(build_session(), options.tables), options.output)


if __name__ == "__main__":
    main()
