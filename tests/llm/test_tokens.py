from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from firmframe.llm import queries, tokenizing
from firmframe.llm.token_counts import with_token_counts
from firmframe.llm.tokenizing import Encoder, tokenizer_path
from tests.llm.corpora import (
    documents,
    prose,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support import collect_rows

PIECE_TOKENIZER_FILE = "piece_bpe_32k.model"

# Synthetic fragments that tokenizers treat as special cases.
FRAGMENTS = [
    *" \t\n\r\x1f\x00\x85\xa0\u2003\u3000\u200b\ufeff\u2581\u0301İΣé字😀'.7",
    *("  ", " ", "the", "s", "<s>", "<|endoftext|>"),
]


@cache
def whole_text_ids(name):
    path = tokenizer_path(name)
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(model_file=path).encode
    tokenizer = tokenizers.Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@cache
def encoder(name):
    path = Path(tokenizer_path(name))
    return Encoder(path.suffix, path.read_bytes())


@pytest.mark.parametrize(
    "name", [PIECE_TOKENIZER_FILE, "word_bpe_49k.json", "byte_bpe_50k.json"]
)
@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join),
        min_size=1,
    )
)
def test_chunked_encoding_matches_whole_text_encoding(name, texts):
    expected = list(map(whole_text_ids(name), texts))
    ids, counts = encoder(name).encode(pa.array(texts))
    assert ids.tolist() == [token for tokens in expected for token in tokens]
    assert (
        counts.tolist()
        == encoder(name).count(pa.array(texts)).tolist()
        == list(map(len, expected))
    )


def test_text_is_not_split_when_tokens_span_spaces():
    model = tokenizers.models.BPE(
        {"a": 0, " ": 1, "a ": 2, "a a": 3}, [("a", " "), ("a ", "a")]
    )
    multiword_encoder = Encoder(".json", tokenizers.Tokenizer(model).to_str().encode())
    assert multiword_encoder.encode(pa.array(["a a"]))[0].tolist() == [3]


def test_token_counts_are_correct_when_cache_is_full(monkeypatch):
    monkeypatch.setattr(tokenizing, "_MEMO_BYTES", 500)
    for text in map(prose, range(10)):
        assert encoder(PIECE_TOKENIZER_FILE).count(pa.array([text])).tolist() == [
            len(whole_text_ids(PIECE_TOKENIZER_FILE)(text))
        ]


def test_counts_tokens_in_edge_case_rows(spark):
    texts = [None, "", " ", "é", "é", prose(1, 100_000), "x" * 50_000]
    counts_df = with_token_counts(
        with_conflicting_columns(documents(spark, *texts)),
        tokenizer_path(PIECE_TOKENIZER_FILE),
    )
    filled_texts = [text or "" for text in texts]
    expected = [
        (doc_id, len(text.encode()), len(whole_text_ids(PIECE_TOKENIZER_FILE)(text)))
        for doc_id, text in enumerate(filled_texts)
    ]
    assert collect_rows(counts_df, "doc_id", "n_bytes", "n_tokens") == expected


def test_count_tokens_matches_reference_tokenizer(spark, data_dir):
    texts = {
        doc["doc_id"]: doc["text"] or ""
        for doc in read_stored_rows(data_dir, "documents")
    }
    counts = {
        doc_id: len(whole_text_ids(PIECE_TOKENIZER_FILE)(text))
        for doc_id, text in texts.items()
    }
    expected = [
        (doc_id, len(texts[doc_id].encode()), n, n > 4096)
        for doc_id, n in sorted(counts.items())
    ]
    assert collect_rows(queries.count_tokens(spark, data_dir)) == expected
