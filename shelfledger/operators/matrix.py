"""Pairwise matrix generation, for outputs that require every cell.

For proximity search use `neighbors`, which finds close pairs without enumerating all pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, count, expr, pmod, struct, xxhash64

from shelfledger.operators.joins import lookup
from shelfledger.session import get_shuffle_partitions

TILE_SIDE = 256


def matrix_cells(
    members: DataFrame, group_col: str, id_col: str, tile_side: int = TILE_SIDE
) -> DataFrame:
    """Return one row per cell of each group's square matrix, with the two members as structs `row` and `column`.

    The matrix is split into square tiles of about `tile_side` members per side and joined by tile, so a large
    group is spread across all tasks and nothing is broadcast. The partition count is fixed because adaptive
    query execution would size partitions by their small input rather than by the cells they produce.
    """
    tile_counts = members.groupBy(group_col).agg(
        ceil(count("*") / tile_side).alias("tiles")
    )
    replicated = lookup(members, tile_counts, group_col, "inner").select(
        group_col,
        struct(*[name for name in members.columns if name != group_col]).alias(
            "member"
        ),
        pmod(xxhash64(id_col), "tiles").alias("own"),
        expr("explode(sequence(0L, tiles - 1)) as other"),
    )
    tile_keys = [group_col, "tile_row", "tile_column"]
    num_partitions = get_shuffle_partitions(members.sparkSession)
    row_members = replicated.toDF(
        group_col, "row", "tile_row", "tile_column"
    ).repartition(num_partitions, *tile_keys)
    column_members = replicated.toDF(
        group_col, "column", "tile_column", "tile_row"
    ).repartition(num_partitions, *tile_keys)
    return row_members.join(column_members.hint("merge"), tile_keys).select(
        group_col, "row", "column"
    )
