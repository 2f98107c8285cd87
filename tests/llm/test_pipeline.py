import re

import pytest
from pyspark.sql.functions import array, col, length, when

import corpus_pipeline
from firmframe.llm import queries
from firmframe.sources.folders import Location
from firmframe.sources.workspace import materialize, get_shared_folder
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    VECTOR_SCHEMA,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import create_df, collect_rows
from tests.test_plans import find_plan_nodes

QUERIES = [
    queries.score_quality,
    queries.group_similar_documents,
    queries.measure_repeated_text,
    queries.identify_languages,
    queries.approximate_neighbours,
    queries.archive_pages,
    queries.exact_neighbours,
    queries.pack_documents,
    queries.mix_sources,
    queries.count_tokens,
    corpus_pipeline.run,
]


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name, schema in {
        "documents": DOCUMENT_SCHEMA,
        "embeddings": VECTOR_SCHEMA,
        "pages": "pages",
    }.items():
        create_df(spark, schema, []).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


@pytest.fixture(scope="module")
def hostile_dir(spark, tmp_path_factory):
    """Write deliberately malformed tables with all-null rows, duplicates, oversized texts and invalid UTF-8."""
    folder = tmp_path_factory.mktemp("hostile")
    texts = [
        prose(1, 300_000),
        "x" * 1_000_000,
        "\0 " * 300,
        "\n" * 500,
        prose(2),
        prose(2),
    ]
    raw_rows = [
        *enumerate(map(str.encode, texts)),
        *[(20, b"a\xff\xc3 " * 200), (None, None)] * 2,
    ]
    input_df = create_df(spark, "id long, raw binary", raw_rows).withColumn(
        "text", col("raw").cast("string")
    )
    label = when(col("id") < 5, "en")
    tables = {
        "documents": input_df.select("id", "text", label, label).toDF(
            "doc_id", "text", "lang", "source"
        ),
        "pages": input_df.select("id", label, "text").toDF("page_id", "url", "html"),
        "embeddings": input_df.select("id", array(length("raw").cast("float"))).toDF(
            "vec_id", "embedding"
        ),
    }
    for name, df in tables.items():
        with_conflicting_columns(df).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def test_pipeline_applies_each_stage_and_preserves_clean_documents(spark, tmp_path):
    passage = prose(100, 51)
    overlapping_texts = [f"{prose(101)}\n{passage}", f"{passage}\t{prose(102)}"]
    dirty_texts = [
        None,
        "",
        "1 2 3",
        prose(0),
        prose(1) + " edited",
        *overlapping_texts,
    ]
    sources, labels = [None, "a", "b"], [None, "en"]
    clean_docs = [
        {"text": prose(n), "source": sources[n % 3], "lang": labels[n % 2]}
        for n in range(12)
    ]
    input_df = with_conflicting_columns(
        documents(spark, *clean_docs, *dirty_texts, {"doc_id": 2} | clean_docs[2])
    )
    results = [input_df]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], "")))
    _, identified_df, deduped_df, trimmed_df, mixed_df, packed_df = results

    assert all(result.dtypes == input_df.dtypes for result in results[:-1])
    clean_rows = [(n, prose(n)) for n in range(12)]
    assert [doc_id for (doc_id,) in collect_rows(identified_df, "doc_id")] == sorted(
        [2, *range(12), *range(15, 19)]
    )
    assert collect_rows(deduped_df, "doc_id", "text") == [
        *clean_rows,
        (17, dirty_texts[5]),
        (18, dirty_texts[6]),
    ]
    assert collect_rows(trimmed_df, "doc_id", "text") == [
        *clean_rows,
        (17, prose(101) + "\n"),
        (18, "\t" + prose(102)),
    ]
    source_a_words = sum(
        len(text.split())
        for (text,) in collect_rows(mixed_df.filter("source = 'a'"), "text")
    )
    assert source_a_words == round(14 * 120 * 5 / 13)
    assert collect_rows(packed_df, "doc_id") == collect_rows(mixed_df, "doc_id")

    input_df.write.parquet(str(tmp_path / "documents.parquet"))
    n_tables = len(Location(spark, get_shared_folder(spark)).names())
    assert collect_rows(corpus_pipeline.run(spark, str(tmp_path))) == collect_rows(
        packed_df
    )
    assert len(Location(spark, get_shared_folder(spark)).names()) == n_tables + 1


def test_stages_shuffle_text_and_call_python_at_most_once(
    spark, at_scale, data_dir, capsys
):
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    for (_, stage), n_shuffles, n_udf_calls in zip(
        corpus_pipeline.STAGES, (0, 1, 1, 1), (1, 0, 1, 0)
    ):
        stage(spark, docs_df, data_dir).explain("formatted")
        plan = capsys.readouterr().out
        # During deduplication, documents appear in the shuffle as the ``first`` aggregate.
        text_shuffles = [
            node
            for node in find_plan_nodes(plan, "Exchange")
            if re.search("(document|text|first)#", node)
        ]
        assert len(text_shuffles) == n_shuffles
        assert len(find_plan_nodes(plan, "ArrowEvalPython")) == n_udf_calls
        assert not re.search("BatchEvalPython|CartesianProduct|NestedLoop", plan)


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_query_returns_no_rows_for_empty_tables(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_query_handles_malformed_tables(spark, hostile_dir, query):
    result = query(spark, hostile_dir).toArrow()
    if "rank" in result.column_names:
        assert len(result) == 2 * 6
    elif "piece" in result.column_names:
        assert len(result) > 100
    else:
        assert len(result) == 10
