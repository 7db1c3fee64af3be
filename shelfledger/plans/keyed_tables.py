"""Schema-agnostic operations on key-value tables: build, replicate, compare and flatten."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, inline, lit, nvl2, when

from shelfledger.functions.columns import optimizer_barrier, first_matching_label
from shelfledger.functions.tagged import flatten_document
from shelfledger.functions.text import canonicalize_json, parse_json_object
from shelfledger.operators.changes import put
from shelfledger.operators.dedupe import keep_last
from shelfledger.operators.hash_tree import HashTree
from shelfledger.operators.nesting import collect_ordered_list
from shelfledger.operators.rejects import Split, split_rejects
from shelfledger.operators.sequencing import batch_number, with_group_row_number
from shelfledger.session import run_concurrently, materialize, release

ITEM_KEY = ["table_name", "hash_key", "range_key"]
SCALAR_TAGS = ("S", "N", "BOOL", "NULL")


def replicate(source: DataFrame, destination: DataFrame) -> DataFrame:
    """Upsert every source item into the destination. Attributes are replaced in full, never merged."""
    return put(destination.select(*ITEM_KEY, "seq", "attrs"), source, ITEM_KEY)


def copy_counts(replicated: DataFrame) -> DataFrame:
    return replicated.groupBy("table_name").agg(
        expr("count_if(action != 'kept') as rows_read"),
        expr("count_if(action = 'added') as rows_added"),
        expr("count_if(action = 'replaced') as rows_replaced"),
        expr("count_if(action = 'kept') as rows_kept"),
    )


def find_mismatched_ranges(
    source: DataFrame, destination: DataFrame, rows_per_leaf: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the source and destination items in mismatched key ranges, and the source's `items_read` per table."""
    max_table_rows = (
        source.groupBy("table_name").count().agg(F.max("count")).first()[0] or 0
    )
    hash_tree = HashTree(
        "table_name",
        ITEM_KEY[1:],
        ["attrs"],
        "seq",
        HashTree.bits_for(max_table_rows, rows_per_leaf),
    )
    source_tree, destination_tree = run_concurrently(
        source.sparkSession, hash_tree.build, (source, destination)
    )
    mismatched_leaves = hash_tree.differing_leaves(source_tree, destination_tree)
    release(destination_tree)
    read_counts = source_tree.filter("bits = 0").selectExpr(
        "table_name", "rows as items_read"
    )
    return (
        hash_tree.rows_in(source, mismatched_leaves),
        hash_tree.rows_in(destination, mismatched_leaves),
        read_counts,
    )


def compare_items(source: DataFrame, destination: DataFrame) -> DataFrame:
    """Return the latest source item per key, with its upsert `action` and whether the destination item is `equal`."""
    latest_source, latest_destination = (
        keep_last(df.select(*ITEM_KEY, "seq", "attrs"), ITEM_KEY)
        for df in (source, destination)
    )
    return latest_source.join(
        latest_destination.selectExpr(*ITEM_KEY, "struct(attrs) as stored"),
        ITEM_KEY,
        "left",
    ).selectExpr(
        *latest_source.columns,
        "if(stored is null, 'added', 'replaced') as action",
        "stored is not null and stored.attrs <=> attrs as equal",
    )


def assign_write_batches(upserts: DataFrame, batch_size: int) -> DataFrame:
    """Assign each table's items to consecutive batches, ordered by `seq`."""
    batched = with_group_row_number(upserts, "table_name", "seq").withColumn(
        "batch_no", batch_number("position", batch_size)
    )
    return batched.selectExpr(
        *ITEM_KEY,
        "action",
        "attrs",
        "batch_no",
        f"int(position % {batch_size:d}) as slot",
    )


def build_put_requests(batched: DataFrame) -> DataFrame:
    """Build one request per batch. Attributes stay as strings because even invalid JSON is passed through."""
    items = collect_ordered_list("struct(hash_key, range_key, attrs)", "slot")
    return batched.groupBy("table_name", "batch_no").agg(items.alias("items"))


def summarize_writes(
    tables: DataFrame, read_counts: DataFrame, compared: DataFrame, batched: DataFrame
) -> DataFrame:
    """Count the items read, compared individually, found equal and written, and the write batches, per table."""
    comparison_counts = compared.groupBy("table_name")
    comparison_counts = comparison_counts.agg(
        expr("count(*) as items_compared"), expr("count_if(not equal) as unequal")
    )
    write_counts = batched.groupBy("table_name").agg(
        expr("count(*) as items_put"), expr("max(batch_no) + 1 as batches")
    )
    for counts in (read_counts, comparison_counts, write_counts):
        tables = tables.join(counts, "table_name", "left")
    return tables.fillna(0).selectExpr(
        "table_name",
        "items_read",
        "items_compared",
        "items_read - unequal as items_equal",
        "items_put",
        "batches",
    )


def summarize_drift(live: DataFrame, staging: DataFrame) -> DataFrame:
    """Count keys per table that exist on only one side, or whose attributes are unreadable, equal or different."""
    joined = live.selectExpr(*ITEM_KEY, "struct(attrs) as live").join(
        staging.selectExpr(*ITEM_KEY, "struct(attrs) as staging"), ITEM_KEY, "full"
    )
    # Identical strings, the common case, skip canonicalization and only need to parse.
    is_equal = when(
        expr("live.attrs = staging.attrs"),
        nvl2(parse_json_object("live.attrs"), lit(True), lit(None)),
    )
    is_equal = is_equal.when(
        expr("live.attrs != staging.attrs"),
        canonicalize_json("live.attrs") == canonicalize_json("staging.attrs"),
    )
    state_conditions = {
        "only_live": "staging is null",
        "only_staging": "live is null",
        "unreadable": "equal is null",
        "same": "equal",
        "different": "not equal",
    }
    compared = joined.withColumn("equal", is_equal).withColumn(
        "state", first_matching_label(state_conditions)
    )
    return compared.groupBy("table_name").agg(
        *[expr(f"count_if(state = '{name}') as {name}") for name in state_conditions]
    )


def flatten_attributes(items: DataFrame) -> Split:
    """Flatten nested attributes to one row per scalar value, rejecting items that cannot be parsed."""
    parsed = items.select(
        "*", optimizer_barrier(parse_json_object("attrs")).alias("document")
    )
    valid, rejected = split_rejects(parsed, {"unreadable": "document is null"})
    # The number of opening braces is an upper bound on the nesting depth.
    nodes = flatten_document(
        "document", expr("octet_length(attrs) - octet_length(replace(attrs, '{'))")
    )
    scalars = (
        valid.select("seq", "table_name", inline(nodes))
        .filter(f"tag in {SCALAR_TAGS}")
        .selectExpr(
            "seq",
            "table_name",
            "path as attr_path",
            "tag as type_tag",
            "if(tag = 'NULL', null, cast(value as string)) as attr_value",
        )
    )
    return Split(scalars, rejected.drop("document"))


def find_key_violations(
    df: DataFrame, key_columns: Sequence[str], **extra_aggregates: Column
) -> DataFrame:
    """Return keys that are duplicated or contain a null, with their count in `rows` and any extra aggregates."""
    aggregates = [
        value.alias(name)
        for name, value in {"rows": count("*"), **extra_aggregates}.items()
    ]
    return (
        df.groupBy(*key_columns)
        .agg(*aggregates)
        .filter(" or ".join(["rows > 1", *(f"{name} is null" for name in key_columns)]))
    )


def build_keyed_table(df: DataFrame, key_columns: Sequence[str], version: str) -> Split:
    """Deduplicate by key, keeping the highest `version` (which must be unique) and counting the rest in `displaced`.

    The output is range-partitioned and sorted by key. Rows with the same hash key are therefore contiguous, and
    a skewed hash key spans several files instead of overloading one task. Duplicate keys are detected from the
    key columns alone, so full rows are shuffled only for the range partitioning.
    """
    key_violations = materialize(
        find_key_violations(df, key_columns, winner=F.max(version))
    )
    joined = df.join(key_violations, list(key_columns), "left")
    latest, duplicates = split_rejects(joined, {"displaced": f"{version} < winner"})
    table = latest.selectExpr(*df.columns, "coalesce(rows - 1, 0) as displaced")
    return Split(
        table.repartitionByRange(*key_columns).sortWithinPartitions(*key_columns),
        duplicates.select(*df.columns, "reason"),
    )
