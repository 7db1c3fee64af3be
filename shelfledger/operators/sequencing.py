"""Distributed row numbers and running totals that avoid processing a whole table or group in one task.

Rows are range-partitioned into ordered partitions of similar size (identified by `_slice`), so a skewed key
spans many partitions. Each partition is processed independently and only needs an aggregate of the preceding
ones. The partitioned data is materialized because range bounds are sampled and must not change between the
two passes.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnotnull,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from shelfledger.functions.columns import ColumnOrName, as_list, to_column
from shelfledger.operators.joins import Keys, flag_matching_keys
from shelfledger.session import materialize

Order = ColumnOrName | Sequence[ColumnOrName]

# `monotonically_increasing_id` stores the row index within a partition in its lower 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


def with_row_number(
    df: DataFrame, order_by: Order, output_col: str = "position"
) -> DataFrame:
    """Add a consecutive, zero-based row number. `order_by` must be a unique key."""
    order_by = as_list(order_by)
    helper_cols = {"_slice": spark_partition_id(), "_id": monotonically_increasing_id()}
    partitioned_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(helper_cols)
    )
    return partitioned_df.withColumn(
        output_col,
        _slice_offset(partitioned_df, count("*")) + expr(f"_id & {_ROW_INDEX_MASK}"),
    ).drop(*helper_cols)


def with_offsets(
    df: DataFrame, order_by: Order, size_col: str, output_col: str
) -> DataFrame:
    """Add each row's start offset: the sum of the integer `size_col` over earlier rows. `order_by` must be unique."""
    order_by = as_list(order_by)
    partitioned_df = materialize(
        df.repartitionByRange(*order_by).withColumn("_slice", spark_partition_id())
    )
    local_offset = F.sum(size_col).over(
        Window.partitionBy("_slice").orderBy(*order_by)
    ) - col(size_col)
    return partitioned_df.withColumn(
        output_col, _slice_offset(partitioned_df, F.sum(size_col)) + local_offset
    ).drop("_slice")


def _slice_offset(partitioned_df: DataFrame, size_agg: Column) -> Column:
    # Safe to collect: one row per shuffle partition, regardless of data volume.
    partition_sizes = dict(partitioned_df.groupBy("_slice").agg(size_agg).collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=0,
    )
    return expr(f"array({', '.join(f'{offset}L' for offset in offsets)})[_slice]")


def batch_number(position_col: str, batch_size: int) -> Column:
    """Return the batch index of a zero-based position, for consecutive batches of `batch_size` rows."""
    if batch_size < 1:
        raise ValueError(f"a batch holds at least one row, not {batch_size}")
    return expr(f"({position_col}) div {batch_size:d}")


def preceding(
    df: DataFrame,
    keys: Keys,
    order_by: Order,
    **aggregations: tuple[Callable, Column | str],
) -> DataFrame:
    """Add running aggregates over the preceding rows of each group. `order_by` must be a unique key.

    Each aggregation is a pair such as `(F.sum, "amount")`. Its function must be able to merge its own partial
    results, as sum, min and max can. The result is null for a group's first row. Null keys form one group.
    """
    keys, order_by = as_list(keys), as_list(order_by)

    def aggregate_preceding(window) -> dict[str, Column]:
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return {
            name: agg_func(name).over(preceding_window)
            for name, (agg_func, _) in aggregations.items()
        }

    value_cols = {name: to_column(value) for name, (_, value) in aggregations.items()}
    partitioned_df = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )
    partitioned_df = partitioned_df.withColumns({**value_cols, "_own_row": lit(True)})
    prefix_aggregates = (
        partitioned_df.groupBy(*keys, "_slice")
        .agg(
            *[
                agg_func(name).alias(name)
                for name, (agg_func, _) in aggregations.items()
            ]
        )
        .withColumns(aggregate_preceding(Window.partitionBy(*keys).orderBy("_slice")))
        .dropna(how="all", subset=list(aggregations))
    )
    return (
        partitioned_df.unionByName(prefix_aggregates, allowMissingColumns=True)
        .withColumns(
            aggregate_preceding(
                Window.partitionBy(*keys, "_slice").orderBy("_own_row", *order_by)
            )
        )
        .filter("_own_row")
        .drop("_slice", "_own_row")
    )


def with_group_row_number(
    df: DataFrame, keys: Keys, order_by: Order, output_col: str = "position"
) -> DataFrame:
    """Add a consecutive, zero-based row number within each group."""
    return preceding(df, keys, order_by, **{output_col: (F.sum, "1")}).fillna(
        {output_col: 0}
    )


class GroupParts(NamedTuple):
    """Rows with a `_part` number, separated into unsplit groups (`whole`) and split groups (`cut`)."""

    whole: DataFrame
    cut: DataFrame
    most_per_group: int


def split_groups(
    df: DataFrame,
    key: str,
    order_by: Order,
    rows_per_part: int,
    sizing_df: DataFrame | None = None,
) -> GroupParts:
    """Split each group with more than `rows_per_part` rows into consecutive parts of that size.

    Only oversized groups are sorted. The key must not be null. `sizing_df` can be any DataFrame with at least
    as many rows per key as `df`; pass one if it is cheaper to count.
    """
    group_sizes = (
        (df if sizing_df is None else sizing_df)
        .filter(isnotnull(key))
        .groupBy(key)
        .count()
    )
    oversized_groups = group_sizes.filter(col("count") > rows_per_part)
    max_group_size = oversized_groups.agg(F.max("count")).first()[0]
    base_df = df.withColumn("_part", expr("0L"))
    if max_group_size is None:
        return GroupParts(base_df, base_df.filter("false"), 1)
    flagged_df = materialize(
        flag_matching_keys(base_df, oversized_groups, key, "_oversized")
    )
    numbered_df = with_group_row_number(
        flagged_df.filter("_oversized"), key, order_by, "_place"
    )
    split_df = materialize(
        numbered_df.withColumn("_part", batch_number("_place", rows_per_part)).select(
            base_df.columns
        )
    )
    return GroupParts(
        flagged_df.filter("not _oversized").select(base_df.columns),
        split_df,
        math.ceil(max_group_size / rows_per_part),
    )
