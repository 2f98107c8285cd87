"""Batch tokenization in Spark tasks using a ``tokenizers`` (.json) or ``sentencepiece`` (.model) file.

Texts are split into segments at boundaries that no token can span. This avoids passing very long texts
to the tokenizer in one call, and lets frequently repeated segments be encoded once and cached.
"""

import os
import re
from collections.abc import Callable, Iterator
from itertools import chain, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import SparkSession

from firmframe.llm.arrays import (
    to_list_array,
    get_string_buffers,
    lengths_to_offsets,
    slice_texts_by_bytes,
)
from firmframe.llm.memory import limit_arrow_batches

# Byte limits for each cache lookup, each tokenizer call, and the segment cache itself.
LOOKUP_BYTES = 5 << 20
_CALL_BYTES = 16 << 10
_MEMO_BYTES = 24 << 20

_IDS = pa.list_(pa.uint32())

# Probe text with every pair of character classes around a space, to check that splitting is safe for a tokenizer.
_KINDS = ("the", "A", "7", ".", "'s", "é", "字", "x\n", " y")
_PROBE = " ".join(chain.from_iterable(product(_KINDS, repeat=2)))


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def broadcast_encoder(
    spark: SparkSession, tokenizer_file: str
) -> Callable[[], "Encoder"]:
    """Broadcast a vocabulary file and return a function that tasks call to get their worker's encoder."""
    limit_arrow_batches(spark)
    path = Path(tokenizer_file)
    broadcast = spark.sparkContext.broadcast({"file": (path.suffix, path.read_bytes())})

    def get_encoder() -> Encoder:
        # Workers reuse broadcast values across tasks, so the encoder and its cache are reused too.
        worker_state = broadcast.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = Encoder(*worker_state["file"])
        return worker_state["encoder"]

    return get_encoder


class Encoder:
    """Caching encoder that exactly matches the library's output for whole texts, without adding special tokens.

    Texts are not split if the tokenizer's tokens might span a space.
    """

    def __init__(self, suffix: str, content: bytes):
        tokenizer = self._library = {
            ".model": _SentencePieceTokenizer,
            ".json": _JsonTokenizer,
        }[suffix](content)
        self._may_cut = tokenizer.keeps_words_apart() and self._cuts_leave_probe_alone()
        encode = tokenizer.encode_segments if self._may_cut else tokenizer.encode
        self._lengths = _SegmentCache(
            lambda segments: encode(segments).value_lengths(), pa.int32()
        )
        self._ids = _SegmentCache(encode, _IDS)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        segments, boundaries = self._segments(texts, self._may_cut)
        return _segment_sums(
            np.concatenate(list(self._lengths.look_up(segments))), boundaries
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the token count of each text."""
        segments, boundaries = self._segments(texts, self._may_cut)
        ids = pa.concat_arrays(self._ids.look_up(segments))
        return ids.flatten().to_numpy(), _segment_sums(
            ids.value_lengths().to_numpy(), boundaries
        )

    def _segments(self, texts: pa.Array, split: bool) -> tuple[pa.Array, np.ndarray]:
        """Return the segments and their boundaries: each text's first segment index, then the end index."""
        if self._library.lead:
            texts = pc.binary_replace_slice(texts, 0, 0, self._library.lead)
        offsets, data = get_string_buffers(texts)
        split_points = _find_safe_split_points(offsets, data) if split else offsets[:0]
        positions = np.searchsorted(split_points, offsets)
        return _strings_from_buffers(
            np.insert(split_points, positions, offsets), data
        ), positions + np.arange(len(offsets))

    def _cuts_leave_probe_alone(self) -> bool:
        unsplit, segmented = (
            self._segments(pa.array([_PROBE]), split)[0] for split in (False, True)
        )
        return (
            self._library.encode(unsplit).flatten()
            == self._library.encode(segmented).flatten()
        )


class _SentencePieceTokenizer:
    """SentencePiece adapter. The model prepends a space, so each segment's own leading space is stripped."""

    lead = " "

    def __init__(self, content: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=content)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        stripped = pc.binary_replace_slice(texts, 0, len(self.lead), "")
        return pa.array(
            self._model.encode(stripped.to_numpy(False).tolist(), num_threads=1), _IDS
        )

    encode_segments = encode

    def keeps_words_apart(self) -> bool:
        pieces = self._model.id_to_piece(list(range(len(self._model))))
        return not any(map(re.compile("[^▁]▁").search, pieces))


class _JsonTokenizer:
    lead = ""

    def __init__(self, content: bytes):
        # Each Spark task has a single core, so disable tokenizer parallelism by default.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._model = tokenizers.Tokenizer.from_buffer(content)
        self._model.no_truncation()
        self._model.no_padding()
        self._model.post_processor = None

    def encode(self, texts: pa.Array) -> pa.ListArray:
        encodings = self._model.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], _IDS)

    def encode_segments(self, segments: pa.Array) -> pa.ListArray:
        """Concatenate segments at safe split points, encode them, and regroup the tokens by offset.

        This is twice as fast as :meth:`encode` on short inputs.
        """
        offsets, data = get_string_buffers(segments)
        joined = _strings_from_buffers(
            np.setdiff1d(offsets, _find_safe_split_points(offsets[[0, -1]], data)), data
        ).to_pylist()
        ids, token_starts, char_offset = [], [], 0
        for text, encoding in zip(
            joined, self._model.encode_batch(joined, add_special_tokens=False)
        ):
            ids += encoding.ids
            token_starts += [char_offset + start for start, _ in encoding.offsets]
            char_offset += len(text)
        n_chars = pc.utf8_length(segments).to_numpy()
        return to_list_array(
            np.searchsorted(token_starts, lengths_to_offsets(n_chars)),
            np.array(ids, np.uint32),
        )

    def keeps_words_apart(self) -> bool:
        pre_tokenizer = self._model.pre_tokenizer
        added_tokens = self._model.get_added_tokens_decoder().values()
        if pre_tokenizer is None or any(
            " " in token.content or token.rstrip for token in added_tokens
        ):
            return False
        return len(pre_tokenizer.pre_tokenize_str("a a . . a")) == 5


def _find_safe_split_points(offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Return the byte offsets of interior spaces that are not preceded by whitespace or a word-start marker."""
    is_inner_space = np.append(data == ord(" "), False)
    is_inner_space[offsets] = is_inner_space[offsets - 1] = False
    spaces = np.flatnonzero(is_inner_space)
    last, second_last, third_last = (
        data.take(spaces - lag, mode="clip") for lag in (1, 2, 3)
    )
    # In UTF-8, non-ASCII whitespace and the word-start marker all have the lead byte C2, E1, E2 or E3.
    maybe_separator = (second_last == 0xC2) | (
        (third_last >= 0xE1) & (third_last <= 0xE3)
    )
    return spaces[(last > ord(" ")) & ~maybe_separator]


def _strings_from_buffers(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def _segment_sums(values: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
    return np.diff(np.append(0, np.cumsum(values, dtype=np.int64))[boundaries])


class _SegmentCache:
    """Memory-bounded cache of a function's results, keyed by segment."""

    def __init__(self, compute: Callable[[pa.Array], pa.Array], kind: pa.DataType):
        self._compute = compute
        self._segments = pa.array([], pa.large_string())
        self._values = pa.array([], kind)

    def look_up(self, segments: pa.Array) -> Iterator[pa.Array]:
        for chunk in slice_texts_by_bytes(segments, 2 * LOOKUP_BYTES):
            if self._segments.nbytes + self._values.nbytes > _MEMO_BYTES:
                # Evict the newest entries, since frequent segments tend to be cached early.
                n_retained = len(self._segments) * 2 // 3
                self._segments, self._values = (
                    self._segments[:n_retained],
                    self._values[:n_retained],
                )
            requested = segments[chunk].dictionary_encode()
            n_cached = len(self._segments)
            merged = pa.concat_arrays(
                [self._segments, requested.dictionary]
            ).dictionary_encode()
            cache_misses = merged.dictionary[n_cached:]
            computed = [
                self._compute(cache_misses[batch])
                for batch in slice_texts_by_bytes(cache_misses, _CALL_BYTES)
            ]
            self._segments, self._values = merged.dictionary, pa.concat_arrays(
                [self._values, *computed]
            )
            yield self._values.take(merged.indices[n_cached:]).take(requested.indices)
