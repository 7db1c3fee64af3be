"""Snapshots of the store app's key-value tables.

Snapshots use the same schema as the export, so one job's output can be the next job's input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    lit,
    map_filter,
    map_from_arrays,
    nvl2,
    struct,
    to_json,
)

from shelfledger.functions.columns import optimizer_barrier
from shelfledger.functions.tagged import (
    members,
    overlay,
    overlay_inside,
    tag,
    get_tagged_value,
)
from shelfledger.functions.text import parse_json_object
from shelfledger.schemas import ATTRIBUTE_TYPES

LIVE_ENV = "live"
KEY_COLUMNS = ["hash_key", "range_key"]
SNAPSHOT_COLUMNS = ["seq", "env", "table_name", *KEY_COLUMNS, "attrs"]


def with_attributes(items: DataFrame, table: str) -> DataFrame:
    """Add one typed column per declared attribute. All of them are null if `attrs` is malformed."""
    parsed = items.select(
        "*", optimizer_barrier(parse_json_object("attrs")).alias("document")
    )
    typed_columns = [
        get_tagged_value("document", f"$.{name}", dtype).alias(name)
        for name, dtype in ATTRIBUTE_TYPES[table].items()
    ]
    return parsed.select(*items.columns, *typed_columns)


def _to_tagged_map(df: DataFrame, table: str) -> Column:
    """Build a map of type-tagged values from the columns of `df` that are attributes of the table."""
    attribute_types = {
        name: dtype
        for name, dtype in ATTRIBUTE_TYPES[table].items()
        if name in df.columns
    }
    values = [tag(col(name), dtype) for name, dtype in attribute_types.items()]
    return map_from_arrays(lit(list(attribute_types)), array(*values))


def _ensure_range_key(df: DataFrame) -> DataFrame:
    return df if "range_key" in df.columns else df.withColumn("range_key", lit(""))


def update_items(
    snapshot: DataFrame, updates: DataFrame, table: str, *, inside: bool = False
) -> DataFrame:
    """Return a new snapshot with partial updates applied, preserving all other items and attributes.

    `updates` has one row per key and a column per attribute. If it has a `changed` array column, only the
    attributes listed there are set. With `inside`, map attributes are merged rather than replaced. Malformed
    `attrs` on an updated item are treated as empty.
    """
    patch = _to_tagged_map(updates, table)
    if "changed" in updates.columns:
        patch = map_filter(patch, lambda name, _: array_contains("changed", name))
    patches = _ensure_range_key(updates).select(*KEY_COLUMNS, patch.alias("patch"))
    merge = overlay_inside if inside else overlay
    patched_attrs = to_json(merge(members(parse_json_object("attrs")), col("patch")))
    return (
        snapshot.select(SNAPSHOT_COLUMNS)
        .join(patches, KEY_COLUMNS, "left")
        .withColumn("attrs", nvl2("patch", patched_attrs, "attrs"))
        .select(SNAPSHOT_COLUMNS)
    )


def with_serialized_attrs(df: DataFrame, table: str) -> DataFrame:
    """Serialize the attribute columns into `attrs` as type-tagged JSON. The inverse of `with_attributes`."""
    return df.withColumn("attrs", to_json(_to_tagged_map(df, table)))


def to_snapshot_items(df: DataFrame, table: str) -> DataFrame:
    """Convert rows with a key, a `seq` and a column per attribute to the snapshot schema."""
    items = _ensure_range_key(with_serialized_attrs(df, table)).withColumns(
        {"env": lit(LIVE_ENV), "table_name": lit(table)}
    )
    return items.select(SNAPSHOT_COLUMNS)


def upsert_items(
    snapshot: DataFrame, updates: DataFrame, table: str, after: DataFrame | None = None
) -> DataFrame:
    """Return a new snapshot with `updates` upserted as whole items.

    Replaced items keep their `seq`. Inserted items follow all existing ones, ordered by their own `seq`, which must
    be unique and non-negative. `after` can supply the existing `seq` values from a DataFrame that is cheaper to scan.
    """
    next_seq = (
        (snapshot if after is None else after)
        .selectExpr("coalesce(max(seq), 0) + 1")
        .scalar()
    )
    items = to_snapshot_items(updates, table).select(
        *KEY_COLUMNS, struct("seq", "env", "table_name", "attrs").alias("put")
    )
    merged_columns = {
        name: coalesce(f"put.{name}", name) for name in ("env", "table_name", "attrs")
    }
    joined = snapshot.select(SNAPSHOT_COLUMNS).join(items, KEY_COLUMNS, "full")
    return joined.withColumns(
        {**merged_columns, "seq": coalesce("seq", col("put.seq") + next_seq)}
    ).select(SNAPSHOT_COLUMNS)
