"""Extract the main text of web pages with a recurrent text block labeller (based on Leonhardt et al. 2020).

A page is represented as a sequence of leaf blocks. Each block's feature vector encodes its tag path, hashed words and
a few numeric size and position features. A bidirectional LSTM reads the whole sequence and classifies each block.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from shelfledger.llm import arrays, lstm
from shelfledger.llm.markup import (
    BLOCK_TAGS,
    CONTENT_REGIONS,
    REGION_KEYWORDS,
    TextBlock,
    extract_text_blocks,
)
from shelfledger.llm.page_labels import (
    SyntheticLayout,
    get_block_ancestor,
    label_blocks_from_markup,
    count_non_link_chars,
)
from shelfledger.llm.training import Model, bounded_sample, fit_on_sample

SAMPLE_PAGES = 300
SAMPLE_BYTES = 8 << 20

NUM_LAYOUTS = 1200
TRAINING_STEPS = 300
BATCH_PAGES = 24
HIDDEN_SIZE = 24

WORD_BUCKETS = 64

# Backpropagation is truncated to this many blocks of a page. Inference always uses the whole page.
_MAX_TRAINING_BLOCKS = 1_000

# Binary tag path features: every enclosing tag, the innermost tag, and the region types they indicate.
_TAGS = sorted(BLOCK_TAGS)
_PATH_FEATURE_NAMES = [
    *_TAGS,
    *(f"<{tag}>" for tag in _TAGS),
    *(f"in {name}" for name in REGION_KEYWORDS),
    "off content",
]
_PATH_FEATURE_INDEX = {name: index for index, name in enumerate(_PATH_FEATURE_NAMES)}

_NUM_NUMERIC_FEATURES = 11


def fit_block_labeller(
    pages: DataFrame,
    *,
    sample_pages: int = SAMPLE_PAGES,
    sample_bytes: int = SAMPLE_BYTES,
) -> Model:
    """Train on up to `sample_pages` rows and about `sample_bytes` bytes of `html`, with labels from `page_labels`."""
    sample = bounded_sample(
        pages.filter("html != ''").selectExpr("html as text"), col("text"), sample_pages
    )
    return fit_on_sample(sample.distinct(), _fit, sample_pages, sample_bytes)


def extract_main_text(
    pages: DataFrame, model: Model, output_col: str = "text"
) -> DataFrame:
    """Add `output_col` with the blocks of `html` that the model classifies as content, one per line.

    Character references are decoded, and whitespace within a block is collapsed to one space. Scripts, styles and
    hidden elements are skipped. Markup may be malformed or truncated. A null page, or one without content, yields ''.
    Rows are processed independently and in full, so duplicates pass through and empty input gives empty output.
    An existing column with the same name is replaced.
    """
    broadcast_model = pages.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("string")
    def main_text(html: pa.Array) -> pa.Array:
        text_batches = map(
            partial(_extract_batch, model=broadcast_model.value),
            arrays.slice_batches([pa.record_batch({"text": html})]),
        )
        return pa.array([text for texts in text_batches for text in texts], pa.string())

    return pages.withColumn(output_col, main_text("html"))


def _parse_blocks(batch: pa.RecordBatch) -> list[list[TextBlock]]:
    return [extract_text_blocks(html) for html in arrays.decode_strings(batch["text"])]


def _extract_batch(batch: pa.RecordBatch, model: Model) -> list[str]:
    pages = _parse_blocks(batch)
    inputs = _featurize_pages(pages)
    is_content = arrays.RaggedArray(lstm.predict(model, *inputs) >= 0.5, inputs.offsets)
    return [
        "\n".join(block.text for block in compress(page, is_content.row(index)))
        for index, page in enumerate(pages)
    ]


def _featurize_pages(pages: list[list[TextBlock]]) -> arrays.RaggedArray:
    """Return one feature vector per block, grouped by page: hashed bag of words, tag path, then numeric features."""
    blocks = [block for page in pages for block in page]
    texts = arrays.to_ragged_bytes(
        pa.array([block.text for block in blocks], pa.string())
    )
    words = arrays.hash_words(texts, arrays.WORD_BYTE_MASK)
    flat_indices = words.owners * WORD_BUCKETS + arrays.hash_to_bucket(
        words.values, WORD_BUCKETS
    )
    word_counts = np.bincount(
        flat_indices, minlength=len(blocks) * WORD_BUCKETS
    ).reshape(-1, WORD_BUCKETS)

    path_to_id = {}
    path_keys = (
        (block.element.path, block.element.container.name, block.element.regions)
        for block in blocks
    )
    path_ids = [path_to_id.setdefault(key, len(path_to_id)) for key in path_keys]
    path_features = np.zeros((len(path_to_id), len(_PATH_FEATURE_INDEX)), np.float32)
    for row, (path, innermost_tag, regions) in zip(path_features, path_to_id):
        # An enclosing form may be just a wrapper, so it contributes only through its region.
        names = [
            *(path - {"form"}),
            f"<{innermost_tag}>",
            *(f"in {name}" for name in regions),
        ]
        row[_PATH_FEATURE_INDEX["off content"]] = bool(regions - CONTENT_REGIONS)
        row[
            [_PATH_FEATURE_INDEX[name] for name in names if name in _PATH_FEATURE_INDEX]
        ] = 1

    numeric_features = np.array(
        [row for page in pages for row in _numeric_features(page)]
    ).reshape(-1, _NUM_NUMERIC_FEATURES)
    vectors = np.hstack(
        [
            word_counts / np.maximum(words.lengths, 8)[:, None],
            path_features[path_ids],
            numeric_features,
        ],
        dtype=np.float32,
    )
    return arrays.RaggedArray(
        vectors, arrays.lengths_to_offsets([len(page) for page in pages])
    )


def _numeric_features(page: list[TextBlock]) -> Iterator[tuple]:
    """Yield each block's length, link density, local share of non-link text, and DOM position relative to its neighbours."""
    parents = [get_block_ancestor(block, 1) for block in page]
    non_link_chars = Counter()
    for block, parent in zip(page, parents):
        non_link_chars[parent] += count_non_link_chars(block)
    total_non_link_chars = non_link_chars.total() or 1
    for index, (block, parent) in enumerate(zip(page, parents)):
        prev_index = max(index - 1, 0)
        next_index = min(index + 1, len(page) - 1)
        yield (
            1,
            math.tanh(math.log(len(block.text) / 60) / 2),
            block.link_share,
            count_non_link_chars(block) / total_non_link_chars,
            non_link_chars[parent] / total_non_link_chars,
            non_link_chars[get_block_ancestor(block, 2)] / total_non_link_chars,
            non_link_chars[get_block_ancestor(block, 3)] / total_non_link_chars,
            parent is parents[prev_index],
            parent is parents[next_index],
            math.tanh((block.element.depth - page[prev_index].element.depth) / 2),
            math.tanh((block.element.depth - page[next_index].element.depth) / 2),
        )


def _fit(sample: list[pa.RecordBatch]) -> Model:
    rng = np.random.default_rng(0)
    pages = [page for batch in sample for page in _parse_blocks(batch) if page]
    labels = [label_blocks_from_markup(page) for page in pages]
    articles = [
        [block.text for block in compress(*labelled_page)]
        for labelled_page in zip(pages, labels)
        if any(labelled_page[1])
    ]
    # Synthetic layouts teach structure regardless of wording, so placeholder text works if no articles were sampled.
    articles = articles or [list(REGION_KEYWORDS.values())]
    filler_words = [
        word for article in articles for text in article for word in text.split()
    ]
    for seed in range(NUM_LAYOUTS):
        article = articles[seed % len(articles)]
        start = rng.integers(len(article))
        html, block_labels = SyntheticLayout(seed, filler_words).page(
            article[start : start + rng.integers(1, 12)]
        )
        pages.append(extract_text_blocks(html))
        labels.append(block_labels)
    vectors, offsets = _featurize_pages(pages)
    sequence_starts = [
        offset
        for page_bounds in pairwise(offsets)
        for offset in range(*page_bounds, _MAX_TRAINING_BLOCKS)
    ]
    inputs = arrays.RaggedArray(vectors, np.append(sequence_starts, len(vectors)))
    targets = arrays.RaggedArray(
        np.concatenate(labels).astype(np.float32), inputs.offsets
    )

    batch_indices = rng.integers(
        len(sequence_starts), size=(TRAINING_STEPS, BATCH_PAGES)
    )
    batches = (
        (*inputs.take(indices), targets.take(indices).values)
        for indices in batch_indices
    )
    model = lstm.init_weights(inputs.values.shape[1], HIDDEN_SIZE, rng)
    return lstm.train(model, batches, np.linspace(0.03, 0.001, TRAINING_STEPS).tolist())
