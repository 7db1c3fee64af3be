"""Toxicity classification using logistic regression trained with FTRL-proximal (McMahan et al. 2013).

Features are hashed words, word stems, bigrams and skip-grams. Per-feature learning rates let the model learn
rare toxic terms quickly, and L1 regularization keeps nearly all weights at exactly zero. Only the nonzero
weights are stored and broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfledger.llm import arrays
from shelfledger.llm.arrays import RaggedArray
from shelfledger.llm.training import (
    Model,
    fit_on_sample,
    labelled_sample,
    score_texts,
    sigmoid,
)

SAMPLE_ROWS = 20_000
SAMPLE_BYTES = 32 << 20

# Words and stems hash into the lower half of the feature space, and word pairs into the upper half. The space
# is large enough that collisions with a weighted feature are rare, even for long texts.
HASH_BITS = 40
_HALF_HASH_RANGE = 1 << HASH_BITS - 1

# Lengths of the word prefixes used as stems, so that inflected forms share features.
STEM_BYTES = (4, 5, 6, 7)

# Distances between paired words: bigrams, and skip-grams that skip one or two words.
PAIR_DISTANCES = (1, 2, 3)

# Repeated words are a stronger signal than a single mention. A feature ID's low bits encode the occurrence index.
MAX_FEATURE_COUNT = 3
_REPEAT = 0b11

# A text's score is the maximum over passages of this length. Otherwise weak signals would accumulate in long texts.
PASSAGE_WORDS = 256

# Downweight pairs: they far outnumber words, and most add no information beyond their individual words.
_PAIR_FEATURE_WEIGHT = 0.3

# Pseudocount, in texts, used to smooth each feature's toxic rate toward the overall rate.
_PRIOR_PSEUDOCOUNT = 3


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL hyperparameters: `alpha` and `beta` set the per-coordinate learning rates, `l1` and `l2` the regularization.

    Training runs for `epochs` passes or `min_updates` updates, whichever is longer.
    """

    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 0.5
    l2: float = 0.01
    epochs: int = 3
    min_updates: int = 12_000

    def weights(self, z: np.ndarray, grad_sq_sum: np.ndarray) -> np.ndarray:
        """Compute the closed-form weights. A weight is exactly zero when its accumulator satisfies `|z| <= l1`."""
        thresholded = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -thresholded / (
            (self.beta + np.sqrt(grad_sq_sum)) / self.alpha + self.l2
        )

    def fit(
        self, examples: list[np.ndarray], labels: np.ndarray, feature_values: np.ndarray
    ) -> np.ndarray:
        """Fit weights to examples given as distinct feature indices, where feature `i` has value `feature_values[i]`."""
        z, grad_sq_sum = np.zeros((2, len(feature_values)))
        for step in range(
            max(self.epochs * len(examples), self.min_updates) if examples else 0
        ):
            indices = examples[step % len(examples)]
            label = labels[step % len(examples)]
            weights = self.weights(z[indices], old_sq_sum := grad_sq_sum[indices])
            gradient = (
                sigmoid(weights @ feature_values[indices]) - label
            ) * feature_values[indices]
            grad_sq_sum[indices] = new_sq_sum = old_sq_sum + gradient**2
            z[indices] += (
                gradient
                - (np.sqrt(new_sq_sum) - np.sqrt(old_sq_sum)) / self.alpha * weights
            )
        return self.weights(z, grad_sq_sum)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    sample_rows: int = SAMPLE_ROWS,
    sample_bytes: int = SAMPLE_BYTES,
    learner: FtrlConfig = FtrlConfig(),
) -> Model:
    """Train a toxicity model on `docs` (`doc_id`, `text`) and `labels` (`doc_id`, `label`), where 1 is toxic and 0 is not.

    Uses at most `sample_rows` texts and approximately `sample_bytes` bytes. Null and other labels are ignored.
    A text with multiple labels becomes a single example with the mean label.
    """
    sample = labelled_sample(docs, labels, sample_rows)
    return fit_on_sample(
        sample, partial(_fit, learner=learner), sample_rows, sample_bytes
    )


def score_toxicity(docs: DataFrame, model: Model, name: str = "score") -> DataFrame:
    """Add column `name` with the highest toxicity probability of any passage in each row's `text`.

    Null or empty text is scored using only the bias. A model trained without labels returns 0.5.
    Rows are scored independently and without truncation, so duplicates are preserved and empty input produces
    empty output. An existing column with the same name is replaced.
    """
    return score_texts(docs, model, _predict_probabilities, name)


def _extract_features(texts: RaggedArray) -> tuple[RaggedArray, np.ndarray, np.ndarray]:
    """Return the word offsets per text, and the first-word index and feature ID of every word, stem and pair."""
    starts, lengths = arrays.find_word_spans(texts, arrays.WORD_BYTE_MASK)
    lowercased = arrays.ASCII_LOWER.take(texts.values)
    row_ids = starts.owners
    word_hashes = arrays.hash_spans(lowercased, starts.values, lengths)
    prefixes = arrays.sliding_uint64(lowercased)[starts.values]
    feature_groups = [
        (
            np.arange(len(word_hashes)),
            arrays.hash_to_bucket(word_hashes, _HALF_HASH_RANGE),
        )
    ]
    for stem_length in STEM_BYTES:
        eligible_idx = np.flatnonzero(lengths >= stem_length)
        feature_groups.append(
            (
                eligible_idx,
                arrays.hash_to_bucket(
                    arrays.mix64(prefixes[eligible_idx] << 64 - 8 * stem_length),
                    _HALF_HASH_RANGE,
                ),
            )
        )
    for distance in PAIR_DISTANCES:
        left_idx = np.flatnonzero(row_ids[:-distance] == row_ids[distance:])
        pair_hashes = arrays.mix64(
            word_hashes[left_idx] * arrays.GOLDEN_RATIO_64
            + word_hashes[left_idx + distance]
            + distance
        )
        feature_groups.append(
            (
                left_idx,
                _HALF_HASH_RANGE + arrays.hash_to_bucket(pair_hashes, _HALF_HASH_RANGE),
            )
        )
    return starts, *map(np.concatenate, zip(*feature_groups))


def _encode_feature_counts(
    row_ids: np.ndarray, feature_ids: np.ndarray, texts: int
) -> RaggedArray:
    """Return each text's sorted feature IDs, encoding second and third occurrences as separate features."""
    packed_keys = np.sort(row_ids << HASH_BITS | feature_ids & ~_REPEAT)
    occurrence_idx = arrays.concat_ranges(0, arrays.find_runs(packed_keys)[1])
    packed_keys = (packed_keys | occurrence_idx)[occurrence_idx < MAX_FEATURE_COUNT]
    return arrays.from_row_ids(
        packed_keys & 2 * _HALF_HASH_RANGE - 1, packed_keys >> HASH_BITS, texts
    )


def _iter_example_features(sample: list[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield the distinct feature IDs of each text."""
    for batch in sample:
        word_starts, word_idx, feature_ids = _extract_features(
            arrays.to_ragged_bytes(batch["text"])
        )
        yield from map(
            _encode_feature_counts(
                word_starts.owners[word_idx], feature_ids, len(batch)
            ).row,
            range(len(batch)),
        )


def _fit(sample: list[pa.RecordBatch], learner: FtrlConfig) -> Model:
    # Keep only features that occur in at least two toxic texts. They are indexed from 0, with the bias last.
    toxic_batches = [batch.filter(batch["label"].to_numpy() > 0) for batch in sample]
    vocabulary, doc_freq = np.unique(
        np.concatenate([np.zeros(0, np.int64), *_iter_example_features(toxic_batches)]),
        return_counts=True,
    )
    vocabulary = vocabulary[doc_freq > 1]
    examples = [
        indices[indices >= 0].astype(np.int32)
        for indices in map(
            partial(arrays.find, vocabulary), _iter_example_features(sample)
        )
    ]
    labels = np.concatenate([[], *(batch["label"].to_numpy() for batch in sample)])

    feature_values = _compute_feature_lift(
        examples, labels, len(vocabulary)
    ) * np.where(vocabulary < _HALF_HASH_RANGE, 1, _PAIR_FEATURE_WEIGHT)
    examples = [
        np.append(indices[feature_values[indices] > 0], len(vocabulary))
        for indices in examples
    ]
    weights = learner.fit(examples, labels, np.append(feature_values, 1))
    nonzero_idx = np.flatnonzero(weights[:-1])
    return {
        "features": vocabulary[nonzero_idx],
        "weights": weights[nonzero_idx] * feature_values[nonzero_idx],
        "bias": weights[-1:],
    }


def _compute_feature_lift(
    examples: list[np.ndarray], labels: np.ndarray, num_features: int
) -> np.ndarray:
    """Score each feature by how much it raises the toxic rate above the base rate (based on Wang and Manning 2012).

    With binary features, the thousands of benign features in a long toxic text would outweigh its few toxic ones.
    Features that lower the rate score zero, so padding a toxic text with such words does not evade detection.
    """
    doc_freq, toxic_counts = np.zeros((2, num_features))
    for indices, label in zip(examples, labels):
        doc_freq[indices] += 1
        toxic_counts[indices] += label
    base_rate = (labels.sum() + 1) / (len(labels) + 2)
    toxic_rate = (toxic_counts + _PRIOR_PSEUDOCOUNT * base_rate) / (
        doc_freq + _PRIOR_PSEUDOCOUNT
    )
    return (2 * np.maximum(toxic_rate - base_rate, 0) / (1 - base_rate)) ** 2


def _predict_probabilities(texts: RaggedArray, model: Model) -> np.ndarray:
    word_starts, word_idx, feature_ids = _extract_features(texts)
    # Prefilter with a lookup table on the high bits to discard most features before sorting.
    is_candidate = np.isin(
        feature_ids >> HASH_BITS - 16, model["features"] >> HASH_BITS - 16, kind="table"
    )
    word_idx = word_idx[is_candidate]
    feature_ids = feature_ids[is_candidate]
    # Passages are sliding windows with 50% overlap, so each word belongs to two.
    row_ids = word_starts.owners[word_idx]
    stride = PASSAGE_WORDS // 2
    passage_offsets = arrays.lengths_to_offsets(word_starts.lengths // stride + 2)
    passage_ids = (
        passage_offsets[row_ids] + (word_idx - word_starts.offsets[row_ids]) // stride
    )
    passage_features = _encode_feature_counts(
        np.append(passage_ids, passage_ids + 1),
        np.tile(feature_ids, 2),
        passage_offsets[-1],
    )
    weights = np.append(model["weights"], 0)[
        arrays.find(model["features"], passage_features.values)
    ]
    logits = (
        np.bincount(passage_features.owners, weights, passage_offsets[-1])
        + model["bias"]
    )
    return sigmoid(np.maximum.reduceat(logits, passage_offsets[:-1]))
