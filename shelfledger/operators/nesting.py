"""Aggregation of child rows into ordered arrays, for nested document outputs.

An array is a single value and must fit in one row. Pipelines therefore nest only as their last step, after all
filtering and deduplication, and compute totals and ranks from flat rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, collect_list, sort_array, struct

from shelfledger.functions.columns import as_list, to_column
from shelfledger.operators.joins import Keys


def collect_ordered_list(value: Column | str, order: Keys) -> Column:
    """Collect a group's values into an array sorted by the unique key `order`, preserving nulls and duplicates."""
    entries = collect_list(struct(*as_list(order), to_column(value).alias("_value")))
    return sort_array(entries)["_value"]


def nest_children(
    parents: DataFrame,
    children: DataFrame,
    on: Keys,
    output_col: str,
    value: Column | str,
    order: Keys,
) -> DataFrame:
    """Add an ordered array of child values to each parent. Parents without children get an empty array."""
    on = as_list(on)
    # Drop orphans first: a placeholder key with no parent could otherwise produce an unbounded array.
    child_arrays = (
        children.join(parents, on, "left_semi")
        .groupBy(*on)
        .agg(collect_ordered_list(value, order).alias(output_col))
    )
    return parents.join(child_arrays, on, "left").withColumn(
        output_col, coalesce(output_col, array())
    )
