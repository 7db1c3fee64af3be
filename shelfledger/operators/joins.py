"""Many-to-one joins that let Spark split skewed keys.

No broadcast hints are used: Spark broadcasts a side only if its size is under the broadcast threshold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, isnotnull, lit

from shelfledger.functions.columns import as_list

Keys = str | Sequence[str]


def lookup(
    df: DataFrame, lookup_df: DataFrame, on: Keys, how: str = "left"
) -> DataFrame:
    """Join to a lookup table that was grouped by the join key.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle, and a side
    that is already grouped by the key would not be shuffled again. Wrapping its key in a no-op expression
    forces a separate shuffle, which also exposes its size after aggregation.
    """
    on = as_list(on)
    return df.join(
        lookup_df.withColumns({key: coalesce(key, key) for key in on}), on, how
    )


def listed(df: DataFrame, keys_df: DataFrame, on: Keys) -> DataFrame:
    """Semi-join: return the rows whose key is in `keys_df`, which may have duplicates. Null keys never match."""
    return lookup(df, keys_df.select(as_list(on)).distinct(), on, "left_semi")


def unlisted(df: DataFrame, keys_df: DataFrame, on: Keys) -> DataFrame:
    """Anti-join: return the rows whose key is not in `keys_df`."""
    return lookup(df, keys_df.select(as_list(on)).distinct(), on, "left_anti")


def flag_matching_keys(
    df: DataFrame, keys_df: DataFrame, on: Keys, flag_col: str
) -> DataFrame:
    """Add a non-null boolean column indicating whether each row's key is in `keys_df`."""
    flagged_keys = (
        keys_df.select(as_list(on)).distinct().withColumn(flag_col, lit(True))
    )
    return lookup(df, flagged_keys, on).withColumn(flag_col, isnotnull(flag_col))
