"""Deduplication and top-k selection per group. Map-side reduction keeps the shuffle small for hot keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, min_by, struct

from shelfledger.functions.columns import ColumnOrName, as_list
from shelfledger.operators.joins import Keys


def _keep_one_per_key(
    agg_fn: Callable,
    df: DataFrame,
    keys: Keys,
    order_by: Keys,
    aggregations: dict[str, Column],
) -> DataFrame:
    keys, order_by = as_list(keys), as_list(order_by)
    value_cols = [name for name in df.columns if name not in keys]
    selected_row = agg_fn(struct(*value_cols), struct(*order_by)).alias("_chosen")
    grouped_df = df.groupBy(*keys).agg(
        selected_row, *[agg_expr.alias(name) for name, agg_expr in aggregations.items()]
    )
    return grouped_df.select(*keys, "_chosen.*", *aggregations)


def keep_last(
    df: DataFrame, keys: Keys, order_by: Keys = "seq", **aggregations: Column
) -> DataFrame:
    """Return the last row per key by `order_by` (nulls sort first), with optional aggregations over the group."""
    return _keep_one_per_key(max_by, df, keys, order_by, aggregations)


def keep_first(
    df: DataFrame, keys: Keys, order_by: Keys = "seq", **aggregations: Column
) -> DataFrame:
    """Return the first row per key by `order_by` (nulls sort first), with optional aggregations over the group."""
    return _keep_one_per_key(min_by, df, keys, order_by, aggregations)


def superseded(
    df: DataFrame, deduplicated_df: DataFrame, row_id: Keys = "seq"
) -> DataFrame:
    """Return the rows dropped by deduplication, with a reject `reason`. `row_id` must be unique and non-null."""
    return df.join(deduplicated_df, as_list(row_id), "left_anti").withColumn(
        "reason", lit("superseded")
    )


def top_per_group(
    df: DataFrame, keys: Keys, order_by: Sequence[ColumnOrName], k: int, rank_col: str
) -> DataFrame:
    """Return the top `k` rows per group, ranked from 1. Spark also applies the limit before the shuffle."""
    row_number = F.row_number().over(
        Window.partitionBy(*as_list(keys)).orderBy(*order_by)
    )
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= k)


def deduplicate_by_id(df: DataFrame, row_id: str) -> DataFrame:
    """Keep one row per `row_id`. Rows with the same ID are assumed identical, so other columns are not compared."""
    return top_per_group(df, row_id, [row_id], 1, "_copy").drop("_copy")
