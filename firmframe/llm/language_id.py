"""Language identification from whole words, backing off to progressively shorter character n-grams.

This is the backoff method of Jauhiainen et al., "HeLI, a Word-Based Backoff Method for Language
Identification". A word is a lowercased sequence of letters and combining marks.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    isnotnull,
    octet_length,
    struct,
    xxhash64,
)

from firmframe.llm.arrays import (
    hash_strings,
    flatten_nonempty,
    concat_ranges,
    find_runs,
    mix_hash64,
    split_words,
    lengths_to_offsets,
    rebatch_by_text_bytes,
    slice_texts_by_bytes,
)
from firmframe.llm.columns import sanitized_text
from firmframe.llm.memory import limit_arrow_batches, release_unused_memory
from firmframe.llm.sampling import bounded_sample
from firmframe.operators.frames import with_columns_once

UNDETERMINED = "und"

# Feature tables are indexed by n-gram length; this index is reserved for whole words.
_WORD_TABLE_INDEX = 0

# Sorted feature hashes, the offsets of each feature's entries, and each entry's language and weight.
# The weight is the feature's log frequency relative to that of a feature unseen in the language.
_FeatureTable = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. ``tables`` holds the word table, followed by one table per n-gram length."""

    languages: list[str]
    tables: list[_FeatureTable]


def fit_language_model(
    docs: DataFrame, sample_bytes: int = 16 << 20, longest_gram: int = 5
) -> LanguageModel:
    """Fit a model on the ``text`` of rows with a non-null ``lang``.

    Samples at most ``sample_bytes`` of whole texts, split evenly across languages. Every word and
    n-gram in the sample is kept, so this parameter also bounds the model size.
    """
    labelled = docs.filter(isnotnull("lang") & (col("text") != ""))
    sample = bounded_sample(
        labelled, xxhash64("text"), octet_length("text"), sample_bytes, col("lang")
    )
    count_features = partial(_count_features, longest_gram=longest_gram)
    counts = (
        sample.select("lang", sanitized_text().alias("text"))
        .distinct()
        .mapInArrow(count_features, "lang string, n int, key long, count double")
        .groupBy("lang", "n", "key")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    languages = sorted(counts["lang"].unique().to_pylist())
    language_ids = pc.index_in(counts["lang"], pa.array(languages, pa.string()))
    counts = counts.set_column(0, "lang", language_ids).sort_by(
        [("key", "ascending"), ("lang", "ascending")]
    )
    tables = [
        _build_feature_table(counts.filter(pc.field("n") == n))
        for n in range(longest_gram + 1)
    ]
    del counts, language_ids
    release_unused_memory()
    return LanguageModel(languages, tables)


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and a ``score`` between 0 and 1, using only ``text`` and without a shuffle.

    The score is the predicted language's tempered posterior times the fraction of words for which the
    model has any evidence. A text that is null or has no letters gets ``und`` and 0, as does every text
    if the model is empty. Ties go to the first language in code point order, so a text in an unknown
    script gets that language with score 0. Existing columns with either name are overwritten.
    """
    limit_arrow_batches(docs.sparkSession)
    broadcast_tables = docs.sparkSession.sparkContext.broadcast(model.tables)
    languages = model.languages

    @arrow_udf("lang_pred string, score double")
    def identify(texts: pa.Array) -> pa.Array:
        chunks = (texts[chunk_slice] for chunk_slice in slice_texts_by_bytes(texts))
        return pa.concat_arrays(
            _predict_languages(chunk, languages, broadcast_tables.value)
            for chunk in chunks
        )

    prediction = identify(sanitized_text())
    return docs.withColumns(
        {"lang_pred": prediction.lang_pred, "score": prediction.score}
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows, unchanged, that score at least ``min_score`` (> 0) in a language the model knows.

    An empty model cannot score texts, so it only drops those that contain no letters.
    """
    if not model.languages:
        return docs.filter(sanitized_text().rlike(r"\p{L}"))
    scored = with_language(docs.select(struct("*").alias("document"), "text"), model)
    flagged = with_columns_once(scored, accepted=col("score") >= min_score)
    return flagged.filter("accepted").select("document.*")


def _dictionary_encode_words(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct words, plus the word index and text index of each occurrence."""
    tokens, text_indices = split_words(texts)
    tokens = tokens.dictionary_encode()
    words, parent_indices = flatten_nonempty(
        pc.split_pattern_regex(pc.utf8_lower(tokens.dictionary), r"[^\pL\pM]+")
    )
    words = words.dictionary_encode()
    words_per_token = np.bincount(parent_indices, minlength=len(tokens.dictionary))
    token_indices = tokens.indices.to_numpy()
    n_words = words_per_token[token_indices]
    occurrences = concat_ranges(
        lengths_to_offsets(words_per_token)[token_indices], n_words
    )
    return (
        words.dictionary,
        words.indices.to_numpy()[occurrences],
        np.repeat(text_indices, n_words),
    )


def _features(words: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return hashes of the words or their n-grams (space-padded if n > 1), and each hash's word index."""
    if n == _WORD_TABLE_INDEX:
        return hash_strings(words).view(np.int64), np.arange(len(words))
    padding = " " if n > 1 else ""
    padded_text = padding + (padding * 2).join(words.to_numpy(False)) + padding
    code_points = np.frombuffer(padded_text.encode("utf-32-le"), np.uint32)
    lengths = pc.utf8_length(words).to_numpy().astype(np.int64) + 2 * len(padding)
    n_grams = np.maximum(lengths - n + 1, 0)
    starts = concat_ranges(lengths_to_offsets(lengths), n_grams)
    keys = np.zeros(len(starts), np.uint64)
    for offset in range(n):
        keys = mix_hash64(keys + code_points[starts + offset])
    return keys.view(np.int64), np.repeat(np.arange(len(words)), n_grams)


def _count_features(
    batches: Iterator[pa.RecordBatch], longest_gram: int
) -> Iterator[pa.RecordBatch]:
    for docs in rebatch_by_text_bytes(batches):
        for language in docs["lang"].unique():
            words, occurrences, _ = _dictionary_encode_words(
                docs["text"].filter(pc.equal(docs["lang"], language))
            )
            frequencies = np.bincount(occurrences, minlength=len(words))
            for n in range(longest_gram + 1):
                keys, word_indices = _features(words, n)
                keys, key_indices = np.unique(keys, return_inverse=True)
                counts = np.bincount(key_indices, frequencies[word_indices]).astype(
                    np.float64
                )
                columns = [
                    pa.repeat(language, len(keys)),
                    np.full(len(keys), n, np.int32),
                    keys,
                    counts,
                ]
                yield pa.record_batch(columns, names=["lang", "n", "key", "count"])


def _build_feature_table(counts: pa.Table) -> _FeatureTable:
    language_ids, keys, frequencies = (
        counts[name].to_numpy() for name in ("lang", "key", "count")
    )
    totals = np.bincount(language_ids, frequencies)
    # Smoothing: an unseen feature counts as half an occurrence in the language with the largest total.
    weights = np.log(frequencies / totals[language_ids] * totals.max(initial=1) / 0.5)
    starts, _ = find_runs(keys)
    offsets = np.append(starts, len(keys)).astype(np.int32)
    return (
        keys[starts],
        offsets,
        language_ids.astype(np.int16),
        weights.astype(np.float32),
    )


def _score_words(
    words: pa.Array, n_languages: int, tables: list[_FeatureTable]
) -> np.ndarray:
    """Score each word per language as the mean weight of its longest features seen in any language."""
    scores = np.zeros((n_languages, len(words)), np.float32)
    unscored = np.arange(len(words))
    for n in (_WORD_TABLE_INDEX, *range(len(tables) - 1, 0, -1)):
        known_keys, offsets, language_ids, weights = tables[n]
        if not (len(unscored) and len(known_keys)):
            continue
        keys, word_indices = _features(words.take(unscored), n)
        positions = np.minimum(np.searchsorted(known_keys, keys), len(known_keys) - 1)
        is_hit = known_keys[positions] == keys
        positions = positions[is_hit]
        word_indices = word_indices[is_hit]
        n_hits = np.bincount(word_indices, minlength=len(unscored))
        n_entries = offsets[positions + 1] - offsets[positions]
        entries = concat_ranges(offsets[positions], n_entries)
        word_indices = np.repeat(word_indices, n_entries)
        contributions = (weights[entries] / n_hits[word_indices]).astype(np.float32)
        np.add.at(
            scores, (language_ids[entries], unscored[word_indices]), contributions
        )
        unscored = unscored[n_hits == 0]
    return scores


def _predict_languages(
    texts: pa.Array, languages: list[str], tables: list[_FeatureTable]
) -> pa.StructArray:
    words, word_indices, text_indices = _dictionary_encode_words(texts)
    word_scores = _score_words(words, max(1, len(languages)), tables)

    def sum_per_text(word_values: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, word_values[word_indices], len(texts))

    n_words = np.maximum(sum_per_text(np.ones(len(words))), 1)
    n_known = sum_per_text(word_scores.any(axis=0))
    # Words are not independent, so scale the logits to grow only with the square root of the word count.
    logits = np.stack([sum_per_text(row) for row in word_scores]) / np.sqrt(n_words)
    scores = n_known / n_words / np.exp(logits - logits.max(axis=0)).sum(axis=0)
    has_prediction = pc.match_substring_regex(texts, r"\pL").to_numpy(False) & bool(
        languages
    )
    labels = pa.array([UNDETERMINED, *languages]).take(
        (logits.argmax(axis=0) + 1) * has_prediction
    )
    return pa.StructArray.from_arrays(
        [labels, scores * has_prediction], ["lang_pred", "score"]
    )
