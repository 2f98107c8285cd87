"""Corpus operators configured with production parameters. Each takes ``(spark, data_dir)``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
)

from firmframe.llm import (
    jaccard_join,
    language_id,
    mixing,
    packing,
    posting_index,
    quality,
    repeated_text,
    threshold_search,
    token_counts,
    warc,
)
from firmframe.llm.tokenizing import tokenizer_path
from firmframe.sources.tables import table_path
from firmframe.sources.workspace import new_folder_path

# Weights are assigned round-robin to the sources, sorted by code point.
SOURCE_WEIGHTS = (5, 2, 1)

PACKING_TOKENIZER = "word_bpe_49k.json"

_CONTEXT_TOKENS = 4096


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and keep flag, using a model trained only on heuristics."""
    docs = _read_table(spark, data_dir, "documents")
    return quality.with_quality(docs, quality.fit_quality_model(docs)).select(
        "doc_id", "quality_score", "keep"
    )


def group_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates into connected components at 90% Jaccard similarity of three-word shingles."""
    join = jaccard_join.JaccardJoin(
        _read_table(spark, data_dir, "documents"), n_words=3, percent=90
    )
    return join.components().select("doc_id", "n_shingles", "component_id")


def measure_repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what removing every repeated 400-byte substring deletes from each document, and hash the rest."""
    with_spans = repeated_text.find_repeated_spans(
        _read_table(spark, data_dir, "documents").select("doc_id", "text"), 400
    )
    n_removed = aggregate(
        "spans", lit(0).cast("long"), lambda acc, span: acc + span.stop - span.start
    )
    return with_spans.select(
        "document.doc_id",
        coalesce(octet_length("document.text"), lit(0)).cast("long").alias("n_bytes"),
        n_removed.alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2(repeated_text.bytes_outside_spans(), 256).alias("kept_sha256"),
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a fifth of the documents from training."""
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    docs = _read_table(spark, data_dir, "documents").withColumn("held_out", held_out)
    model = language_id.fit_language_model(docs.filter(~docs.held_out))
    return language_id.with_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 approximate nearest neighbours of every twentieth vector."""
    vectors = _read_table(spark, data_dir, "embeddings")
    index = posting_index.build_index(vectors)
    queries = _select_query_vectors(vectors)
    return index.search(queries, index.tune(queries))


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top 20 neighbours of every twentieth vector by quantized inner product."""
    vectors = threshold_search.quantize(_read_table(spark, data_dir, "embeddings"))
    return threshold_search.top_k(vectors, _select_query_vectors(vectors))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages as deduplicated WARC archives, then read them back and return each record's metadata."""
    folder = new_folder_path(spark, "archives")
    warc.write_archives(
        warc.pages_to_captures(_read_table(spark, data_dir, "pages")), folder
    )
    records = warc.resolve_revisits(warc.read_archives(spark, folder))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences of at most 2048 tokens and return each piece's placement."""
    pieces = packing.tokenize_into_pieces(
        _read_table(spark, data_dir, "documents"), tokenizer_path(PACKING_TOKENIZER)
    )
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids")
    )


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the weighted source mix."""
    return mixing.plan_source_mix(
        _read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS
    ).documents.drop("key")


def count_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed a 4096-token context window."""
    docs = _read_table(spark, data_dir, "documents")
    with_counts = token_counts.with_token_counts(
        docs, tokenizer_path("piece_bpe_32k.model")
    )
    over_limit = col("n_tokens") > _CONTEXT_TOKENS
    return with_counts.select(
        "doc_id", "n_bytes", "n_tokens", over_limit.alias("over_limit")
    )


def _select_query_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.filter(col("vec_id") % 20 == 0)


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))
