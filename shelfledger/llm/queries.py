"""Queries that run each operator with default settings on a folder of tables and return easily comparable results."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    expr,
    sha2,
    size,
    transform,
)

from shelfledger.llm import (
    bpe,
    decontamination,
    extraction,
    filter_audit,
    jaccard,
    neighbours,
    privacy,
    quality,
    repeats,
    secrets,
    sharding,
    toxicity,
)
from shelfledger.llm.training import Model
from shelfledger.session import apply_default_settings

RANK_FILE = "byte_bpe_multi_50k.tiktoken"

TOXIC_SCORE = 0.7
GOOD_SCORE = 0.5

# Vectors whose id is a multiple of this are used as nearest-neighbour queries.
QUERY_STRIDE = 50

# Holdout split: one third of the documents are excluded from training and used to evaluate the classifiers.
HELD_OUT = "crc32(cast(cast(doc_id as string) as binary)) % 3 <=> 1"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return apply_default_settings(spark).read.parquet(f"{folder}/{name}.parquet")


def load_default_ranks(tokenizer_dir: str | None = None) -> bpe.Ranks:
    """Load the multilingual vocabulary from `tokenizer_dir`, falling back to the TOKENIZER_DIR environment variable."""
    return bpe.read_ranks(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )


def train_quality_model(spark: SparkSession, folder: str) -> Model:
    return quality.fit_quality(
        table(spark, folder, "documents"), _training_labels(spark, folder, "quality")
    )


def jaccard_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shingle count and near-duplicate cluster."""
    return jaccard.jaccard_join(table(spark, folder, "documents"), count_links=False)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much of each document duplicates earlier documents, with a digest of the remaining bytes."""
    return repeats.remove_repeats(table(spark, folder, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) as n_removed",
        "cast(size(spans) as bigint) as n_spans",
        "sha2(kept, 256) as kept_sha256",
    )


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main article text from each page."""
    pages = table(spark, folder, "pages")
    extracted = extraction.extract_main_text(
        pages, extraction.fit_block_labeller(pages)
    )
    return extracted.selectExpr(
        "page_id", "url", "text", "cast(length(text) as bigint) as n_chars"
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model fitted on the training split."""
    docs = table(spark, folder, "documents")
    model = toxicity.fit_toxicity(docs, _training_labels(spark, folder, "toxic"))
    return _threshold_predictions(toxicity.score_toxicity(docs, model), TOXIC_SCORE)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality with a model fitted on the training split."""
    scored = quality.score_quality(
        table(spark, folder, "documents"), train_quality_model(spark, folder)
    )
    return _threshold_predictions(scored, GOOD_SCORE)


def token_digests(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and of the decoded bytes."""
    ranks = load_default_ranks(tokenizer_dir)
    # Decoding with this vocabulary serializes the token ids as little-endian 32-bit integers.
    id_vocab = {rank.to_bytes(4, "little"): rank for rank in ranks.values()}
    return bpe.encode(table(spark, folder, "documents"), ranks).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(bpe.decode(col("ids"), id_vocab), 256).alias("ids_sha256"),
        sha2(bpe.decode(col("ids"), ranks), 256).alias("decoded_sha256"),
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Report the secrets in each document: counts and a digest for the base rules, and the spans of all rules."""
    detections = secrets.find_secrets(table(spark, folder, "documents"))
    return _span_report(detections, [rule.kind for rule in secrets.BASE_RULES])


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Report the PII in each document: counts and a digest for the four base kinds, and all spans to sanitize."""
    return _span_report(
        privacy.find_personal_data(table(spark, folder, "documents")),
        privacy.BASE_KINDS,
    )


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a shard and slot.

    Shards are balanced by bytes, so there is no rule for adding a shard and `grown_shard` is always null.
    """
    return sharding.assign_shards(table(spark, folder, "documents")).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' as law",
        "shard",
        "slot",
        "cast(null as int) as grown_shard",
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the nearest neighbours of each query vector among all vectors."""
    vectors = table(spark, folder, "embeddings")
    return neighbours.nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % QUERY_STRIDE == 0)
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find documents contaminated with benchmark items, returning one row per document and item."""
    return decontamination.find_contamination(
        table(spark, folder, "documents"), table(spark, folder, "benchmark")
    )


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Report, per language, what each of the five quality filters removes at each step of every filter ordering."""
    return filter_audit.audit_filters(
        table(spark, folder, "documents"), table(spark, folder, "labels")
    )


def _span_report(detections: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return detections.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def _training_labels(spark: SparkSession, folder: str, column: str) -> DataFrame:
    return (
        table(spark, folder, "labels")
        .filter(f"not ({HELD_OUT})")
        .select("doc_id", col(column).alias("label"))
    )


def _threshold_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id",
        expr(HELD_OUT).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )
