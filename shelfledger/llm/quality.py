"""Text quality scoring by weighted k-nearest neighbours in a latent semantic analysis (LSA) space.

A text's terms are its words and their *forms* (word shapes): case, length, punctuation, and whether the word
repeats the previous one. Terms are hashed and weighted by TF-IDF, then projected with a truncated SVD fitted on
the labelled texts. The labelled vectors are broadcast, and every text is compared with all of them.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfledger.llm import arrays
from shelfledger.llm.arrays import RaggedArray
from shelfledger.llm.training import Model, fit_on_sample, labelled_sample, score_texts

SAMPLE_ROWS = 6_000
SAMPLE_BYTES = 48 << 20

DIMENSIONS = 64
NEIGHBOURS = 15

WORD_TERMS = 1024
FORM_TERMS = 1024

# Word features reflect topic and language more than quality, so they are weighted lower than word shapes.
_WORD_WEIGHT = 0.3

# A neighbour's vote is weighted by its cosine similarity raised to this power.
_VOTE_WEIGHT_EXPONENT = 16

# Number of texts compared with all labelled vectors per batch.
_BLOCK_TEXTS = 512

_SMALL, _CAPITAL, _INNER_CAPITAL, _DIGIT, _STOP, _SYMBOL, _REPEATED = (
    1 << bit for bit in range(7)
)


def _classify_byte(byte: bytes) -> int:
    if byte.isalnum():
        return _DIGIT if byte.isdigit() else _CAPITAL if byte.isupper() else _SMALL
    return (
        0
        if byte.isspace() or not byte.isascii()
        else _STOP if byte in b".,;:'-" else _SYMBOL
    )


_BYTE_KINDS = np.array([_classify_byte(bytes([byte])) for byte in range(256)], np.uint8)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    sample_rows: int = SAMPLE_ROWS,
    sample_bytes: int = SAMPLE_BYTES,
    dimensions: int = DIMENSIONS,
) -> Model:
    """Fit a quality model on `docs` (`doc_id`, `text`) and `labels` (`doc_id`, `label`), where 1 is good and 0 is bad.

    Training uses at most `sample_rows` texts and about `sample_bytes` bytes, which limits the model size. Null and
    other labels are ignored. A text that is labelled several times counts once, with the mean of its labels.
    """
    sample = labelled_sample(docs, labels, sample_rows)
    return fit_on_sample(
        sample, partial(_fit, dimensions=dimensions), sample_rows, sample_bytes
    )


def score_quality(
    docs: DataFrame, model: Model, neighbours: int = NEIGHBOURS, name: str = "score"
) -> DataFrame:
    """Add column `name` with the similarity-weighted mean label of the labelled texts nearest to each `text`.

    All neighbours tied at the cutoff are included. A null or blank text scores 0. A text with no similar labelled
    text scores 0.5, including when the model is empty. Rows are scored independently and without truncation, so
    duplicate rows are preserved and empty input gives empty output. An existing column called `name` is replaced.
    """
    return score_texts(docs, model, partial(_knn_scores, neighbours=neighbours), name)


def _term_counts(texts: RaggedArray) -> np.ndarray:
    starts, lengths = arrays.find_word_spans(texts, arrays.NON_SPACE_MASK)
    word_hashes = arrays.hash_spans(
        arrays.ASCII_LOWER.take(texts.values), starts.values, lengths
    )
    row_ids = starts.owners
    byte_kinds = _BYTE_KINDS.take(texts.values)
    initial_kinds = byte_kinds[starts.values]
    byte_kinds[byte_kinds == _CAPITAL] = _INNER_CAPITAL
    byte_kinds[starts.values] = initial_kinds
    word_shapes = np.bitwise_or.reduceat(byte_kinds, starts.values).astype(np.int64)
    word_shapes[1:] |= (
        (word_hashes[1:] == word_hashes[:-1]) & (row_ids[1:] == row_ids[:-1])
    ) * _REPEATED
    word_shapes += np.minimum(lengths // 4, 7) * 2 * _REPEATED
    num_terms = WORD_TERMS + FORM_TERMS
    flat_indices = np.concatenate(
        [
            row_ids * num_terms + arrays.hash_to_bucket(word_hashes, WORD_TERMS),
            row_ids * num_terms + WORD_TERMS + word_shapes,
        ]
    )
    return (
        np.bincount(flat_indices, minlength=len(texts.lengths) * num_terms)
        .astype(np.float32)
        .reshape(-1, num_terms)
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def _tfidf_vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    word_features, shape_features = np.hsplit(np.sqrt(counts) * idf, [WORD_TERMS])
    return np.hstack(
        [_WORD_WEIGHT * _l2_normalize(word_features), _l2_normalize(shape_features)]
    )


def _fit(sample: list[pa.RecordBatch], dimensions: int) -> Model:
    empty_counts = np.zeros((0, WORD_TERMS + FORM_TERMS), np.float32)
    counts = np.vstack(
        [
            empty_counts,
            *(_term_counts(arrays.to_ragged_bytes(batch["text"])) for batch in sample),
        ]
    )
    labels = np.concatenate([[], *(batch["label"].to_numpy() for batch in sample)])
    idf = (
        1 + np.log((1 + len(counts)) / (1 + np.count_nonzero(counts, axis=0)))
    ).astype(np.float32)
    tfidf = _tfidf_vectors(counts, idf)
    # Subspace iteration (Halko et al. 2011) finds the leading right singular vectors.
    basis = np.random.default_rng(0).standard_normal(
        (len(idf), 2 * dimensions), np.float32
    )
    for _ in range(4):
        basis = np.linalg.qr(tfidf.T @ (tfidf @ basis))[0]
    projected = tfidf @ basis
    basis = basis @ np.linalg.eigh(projected.T @ projected)[1][:, -dimensions:]
    return {
        "idf": idf,
        "basis": basis.astype(float),
        "vectors": _l2_normalize((tfidf @ basis).astype(float)),
        "labels": labels,
    }


def _knn_scores(texts: RaggedArray, model: Model, neighbours: int) -> np.ndarray:
    scores = []
    for start in range(0, len(texts.lengths), _BLOCK_TEXTS):
        counts = _term_counts(
            texts.take(np.arange(start, min(start + _BLOCK_TEXTS, len(texts.lengths))))
        )
        similarities = (
            _l2_normalize(_tfidf_vectors(counts, model["idf"]) @ model["basis"])
            @ model["vectors"].T
        )
        k = min(neighbours, similarities.shape[1])
        cutoff = np.partition(similarities, -k, axis=1)[:, [-k]] - 1e-12 if k else 0
        text_idx, neighbour_idx = np.nonzero(similarities > np.maximum(cutoff, 0))
        weights = similarities[text_idx, neighbour_idx] ** _VOTE_WEIGHT_EXPONENT
        total_weight, positive_weight = (
            np.bincount(text_idx, votes, len(counts))
            for votes in (weights, weights * model["labels"][neighbour_idx])
        )
        scores.append(
            np.divide(
                positive_weight,
                total_weight,
                out=np.full(len(counts), 0.5),
                where=total_weight > 0,
            )
            * counts.any(axis=1)
        )
    return np.concatenate(scores)
