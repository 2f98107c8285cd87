"""A weakly supervised quality classifier that needs no manual labels.

Overlapping heuristics vote on every document. Expectation-maximisation estimates their accuracies from
their agreement (Dawid and Skene, "Maximum Likelihood Estimation of Observer Error-Rates"). The
resulting soft labels train a linear scorer on hashed features, which also scores the documents on
which the heuristics abstain. Quality here refers to form only: the model does not detect toxicity.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from enum import IntFlag, auto
from math import inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, octet_length, xxhash64

from firmframe.llm.arrays import (
    to_list_array,
    hash_strings,
    run_start_mask,
    mix_hash64,
    split_words,
    rebatch_by_text_bytes,
    slice_texts_by_bytes,
)
from firmframe.llm.columns import sanitized_text
from firmframe.llm.memory import limit_arrow_batches
from firmframe.llm.sampling import bounded_sample
from firmframe.llm.weak_labels import (
    ABSTAIN,
    BAD,
    GOOD,
    fit_label_model,
    fit_logistic_regression,
    sigmoid,
)

_N_FEATURES = 1 << 18


@dataclass(frozen=True)
class LabellingFunction:
    """Votes good if a metric is within ``good``, bad if it is outside ``bearable``, and otherwise abstains."""

    measure: str
    good: tuple[float, float]
    bearable: tuple[float, float]

    def vote(self, values: np.ndarray) -> np.ndarray:
        is_good = (self.good[0] <= values) & (values <= self.good[1])
        is_bad = (values < self.bearable[0]) | (self.bearable[1] < values)
        return np.select([is_good, is_bad], [GOOD, BAD], ABSTAIN)


# All metrics except the first two are fractions of a document's words.
PROSE_LABELLING_FUNCTIONS = (
    LabellingFunction("n_words", good=(50, inf), bearable=(15, inf)),
    LabellingFunction("word_length", good=(4, 7), bearable=(3, 10)),
    LabellingFunction("plain", good=(0.85, 1), bearable=(0.7, 1)),
    LabellingFunction("with_symbols", good=(0, 0.05), bearable=(0, 0.2)),
    LabellingFunction("without_letters", good=(0, 0.05), bearable=(0, 0.2)),
    LabellingFunction("in_capitals", good=(0, 0.05), bearable=(0, 0.25)),
    LabellingFunction("ending_sentences", good=(0.03, 0.2), bearable=(0.01, 0.4)),
    LabellingFunction("stuttering", good=(0, 0.05), bearable=(0, 0.2)),
    LabellingFunction("in_repeated_phrases", good=(0, 0.1), bearable=(0, 0.3)),
)


@dataclass(frozen=True)
class QualityModel:
    """A fitted quality scorer. ``accuracies`` holds each labeller's estimated fraction of correct votes."""

    accuracies: dict[str, float]
    weights: np.ndarray


def fit_quality_model(
    docs: DataFrame,
    labellers: Sequence[LabellingFunction] = PROSE_LABELLING_FUNCTIONS,
    sample_bytes: int = 12 << 20,
) -> QualityModel:
    """Estimate the labellers' accuracies on all documents, then train the scorer on the soft labels.

    Only the count of each vote pattern is collected to the driver, which is at most
    ``3 ** len(labellers)`` rows. The scorer is trained on at most ``sample_bytes`` of whole texts.
    """
    limit_arrow_batches(docs.sparkSession)
    texts = docs.select(sanitized_text().alias("text"))

    def apply_labellers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokenized in _tokenize_batches(batches):
            yield pa.record_batch({"votes": tokenized.votes(labellers)})

    def label_and_featurize(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tokenized in _tokenize_batches(batches):
            yield pa.record_batch(
                {"votes": tokenized.votes(labellers), **tokenized.feature_lists()}
            )

    patterns = (
        texts.mapInArrow(apply_labellers, "votes array<byte>")
        .groupBy("votes")
        .count()
        .toArrow()
    )
    label_model = fit_label_model(
        _lists_to_matrix(patterns["votes"], len(labellers)),
        patterns["count"].to_numpy(),
    )

    sample = bounded_sample(
        texts, xxhash64("text"), octet_length("text") + 1, sample_bytes
    ).distinct()
    training_df = sample.mapInArrow(
        label_and_featurize,
        "votes array<byte>, features array<int>, values array<float>",
    )
    votes, features, values = (
        column.combine_chunks() for column in training_df.toArrow().columns
    )
    targets = label_model.posterior(_lists_to_matrix(votes, len(labellers)))
    coo_arrays = map(
        np.asarray,
        (features.value_parent_indices(), features.flatten(), values.flatten()),
    )
    accuracies = {
        labeller.measure: float(accuracy)
        for labeller, accuracy in zip(labellers, label_model.accuracies())
    }
    return QualityModel(
        accuracies, fit_logistic_regression(*coo_arrays, targets, _N_FEATURES)
    )


def with_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Add or replace the ``quality_score`` (0 to 1) and ``keep`` columns without a shuffle.

    A null or blank text scores 0. ``threshold`` is inclusive, and identical texts get the same score.
    """
    limit_arrow_batches(docs.sparkSession)
    weights = docs.sparkSession.sparkContext.broadcast(model.weights)

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores = [
            _TokenizedBatch(texts[chunk]).score(weights.value)
            for chunk in slice_texts_by_bytes(texts)
        ]
        return pa.array(np.concatenate(scores))

    scored = docs.withColumn("quality_score", score(sanitized_text()))
    return scored.withColumn("keep", scored.quality_score >= threshold)


class _WordFlag(IntFlag):
    LETTER = auto()
    DIGIT = auto()
    PUNCTUATION = auto()
    SYMBOL = auto()
    CAPITALS_ONLY = auto()
    FULL_STOP = auto()
    SAME_AS_LAST = auto()
    REPEATED_PHRASE = auto()


# Each flag is set on the words that match its regex.
_WORD_FLAG_PATTERNS = {
    _WordFlag.LETTER: r"\pL",
    _WordFlag.DIGIT: r"\pN",
    _WordFlag.PUNCTUATION: r"\pP",
    _WordFlag.SYMBOL: r"[\pS\pC#%&*@\\_{}]|[!?]{2}",
    _WordFlag.FULL_STOP: r"[.!?。]\pP*$",
}


class _TokenizedBatch:
    """A batch of texts split into words, with a hash and flags for each word."""

    def __init__(self, texts: pa.Array):
        words, self._owners = split_words(texts)
        self._counts = np.bincount(self._owners, minlength=len(texts))
        encoded = words.dictionary_encode()
        vocab = encoded.dictionary
        word_ids = encoded.indices.to_numpy()
        lengths = pc.utf8_length(vocab).to_numpy()
        flags = (pc.utf8_is_upper(vocab).to_numpy(False) & (lengths > 1)) * np.uint8(
            _WordFlag.CAPITALS_ONLY
        )
        for flag, pattern in _WORD_FLAG_PATTERNS.items():
            flags |= pc.match_substring_regex(vocab, pattern).to_numpy(
                False
            ) * np.uint8(flag)
        self._lengths = lengths[word_ids]
        self._traits = flags[word_ids]
        self._hashes = hash_strings(pc.utf8_lower(vocab))[word_ids]

        prev_hashes = self._previous(self._hashes)
        trigram_hashes = self._owners
        for word_hashes in (self._previous(prev_hashes), prev_hashes, self._hashes):
            trigram_hashes = mix_hash64(trigram_hashes) + word_hashes
        order = np.argsort(trigram_hashes, kind="stable")
        self._traits[order[~run_start_mask(trigram_hashes[order])]] |= np.uint8(
            _WordFlag.REPEATED_PHRASE
        )
        self._traits[prev_hashes == self._hashes] |= np.uint8(_WordFlag.SAME_AS_LAST)

    def votes(self, labellers: Sequence[LabellingFunction]) -> pa.ListArray:
        def flagged_fraction(flags: _WordFlag) -> np.ndarray:
            return self._mean(self._traits & np.uint8(flags) > 0)

        noise_flags = (
            _WordFlag.DIGIT
            | _WordFlag.SYMBOL
            | _WordFlag.CAPITALS_ONLY
            | _WordFlag.SAME_AS_LAST
            | _WordFlag.REPEATED_PHRASE
        )
        metrics = {
            "n_words": self._counts,
            "word_length": self._mean(self._lengths),
            "plain": 1 - flagged_fraction(noise_flags),
            "with_symbols": flagged_fraction(_WordFlag.SYMBOL),
            "without_letters": 1 - flagged_fraction(_WordFlag.LETTER),
            "in_capitals": flagged_fraction(_WordFlag.CAPITALS_ONLY),
            "ending_sentences": flagged_fraction(_WordFlag.FULL_STOP),
            "stuttering": flagged_fraction(_WordFlag.SAME_AS_LAST),
            "in_repeated_phrases": flagged_fraction(_WordFlag.REPEATED_PHRASE),
        }
        votes = np.stack(
            [labeller.vote(metrics[labeller.measure]) for labeller in labellers], axis=1
        )
        return to_list_array(
            np.arange(0, votes.size, len(labellers)), votes.astype(np.int8).ravel()
        )

    def feature_lists(self) -> dict[str, pa.ListArray]:
        """Return each text's sparse feature vector as lists of distinct indices and their values."""
        text_idx, features, values = map(np.concatenate, zip(*self._features()))
        flat_idx, inverse = np.unique(
            text_idx * _N_FEATURES + features, return_inverse=True
        )
        starts = np.searchsorted(flat_idx, np.arange(len(self._counts)) * _N_FEATURES)
        return {
            "features": to_list_array(
                starts, (flat_idx % _N_FEATURES).astype(np.int32)
            ),
            "values": to_list_array(
                starts, np.bincount(inverse, values).astype(np.float32)
            ),
        }

    def score(self, weights: np.ndarray) -> np.ndarray:
        margins = np.zeros(len(self._counts))
        for text_idx, features, values in self._features():
            margins += np.bincount(text_idx, weights[features] * values, len(margins))
        return sigmoid(margins) * (self._counts > 0)

    def _features(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield text indices, hashed feature indices and values for each feature group.

        The groups are the relative frequencies of words, flags and flag bigrams, a length bucket and a bias.
        """
        flags = self._traits.astype(np.uint64)
        per_word = self._owners, 1 / self._counts[self._owners]
        per_text = np.arange(len(self._counts)), np.ones(len(self._counts))
        feature_groups = (
            (per_word, self._hashes),
            (per_word, flags),
            (per_word, self._previous(flags) * 256 + flags),
            (per_text, np.log2(np.minimum(self._counts, 256) + 1).astype(np.uint64)),
            (per_text, np.zeros(len(self._counts), np.uint64)),
        )
        for group_idx, ((text_idx, values), keys) in enumerate(feature_groups):
            hashed = mix_hash64(
                keys * np.uint64(len(feature_groups)) + np.uint64(group_idx)
            )
            yield text_idx, (hashed & np.uint64(_N_FEATURES - 1)).astype(
                np.int64
            ), values

    def _previous(self, values: np.ndarray) -> np.ndarray:
        return np.roll(values, 1) * ~run_start_mask(self._owners)

    def _mean(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self._owners, values, len(self._counts)) / np.maximum(
            self._counts, 1
        )


def _tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[_TokenizedBatch]:
    return (_TokenizedBatch(docs["text"]) for docs in rebatch_by_text_bytes(batches))


def _lists_to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().reshape(-1, width)
