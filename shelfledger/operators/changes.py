"""Diff, upsert and update operators for immutable tables. Each returns a new DataFrame."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, isnotnull, lit, nvl2, struct, when

from shelfledger.functions.columns import (
    all_matching_labels,
    as_list,
    differs,
    to_column,
    first_matching_label,
)
from shelfledger.operators.joins import Keys, lookup


def diff(
    source_df: DataFrame,
    target_df: DataFrame,
    on: Keys,
    comparators: Mapping[str, Callable],
) -> DataFrame:
    """Compare each source row with the target row that has the same unique key.

    Adds `action` ('create', 'update' or 'keep'), `changed` (the fields that differ, in `comparators`
    order) and `stored` (the target row). Rows that exist only in the target are not reported.
    """
    on = as_list(on)
    stored_df = target_df.select(
        *on,
        struct(*[name for name in target_df.columns if name not in on]).alias("stored"),
    )
    changed_fields = all_matching_labels(
        {name: compare(name, f"stored.{name}") for name, compare in comparators.items()}
    )
    return (
        source_df.join(stored_df, on, "left")
        .withColumn("changed", nvl2("stored", changed_fields, array()))
        .withColumn(
            "action",
            expr(
                "if(stored is null, 'create', if(size(changed) > 0, 'update', 'keep'))"
            ),
        )
    )


def apply_changes(
    target_df: DataFrame, changes_df: DataFrame, on: Keys, fields: Sequence[str]
) -> DataFrame:
    """Apply a `diff` result: insert new rows and update any of `fields` listed in `changed`, even to null.

    Every output row includes `action` and `changed`; unchanged rows have the action 'keep'.
    """
    on = as_list(on)
    updates_df = changes_df.filter("action = 'update'").select(
        *on, "action", "changed", struct(*fields).alias("_new")
    )
    update_exprs = {
        name: expr(f"if(array_contains(changed, '{name}'), _new.{name}, {name})")
        for name in fields
    }
    updated_df = target_df.join(updates_df, on, "left").withColumns(update_exprs)
    existing_df = updated_df.selectExpr(
        *target_df.columns,
        "coalesce(action, 'keep') as action",
        "coalesce(changed, array()) as changed",
    )
    return existing_df.unionByName(
        changes_df.filter("action = 'create'").select(existing_df.columns)
    )


def put(target_df: DataFrame, source_df: DataFrame, on: Keys) -> DataFrame:
    """Upsert whole rows by a unique, non-null key. `action` is 'added', 'replaced' or 'kept'."""
    on = as_list(on)
    value_struct = struct(*[name for name in target_df.columns if name not in on])
    joined_df = target_df.select(*on, value_struct.alias("_old")).join(
        source_df.select(*on, value_struct.alias("_new")), on, "full"
    )
    return joined_df.selectExpr(
        *on,
        "coalesce(_new, _old) as _row",
        "if(_new is null, 'kept', if(_old is null, 'added', 'replaced')) as action",
    ).select(*on, "_row.*", "action")


def net_changes(
    before_df: DataFrame,
    after_df: DataFrame,
    on: Keys,
    compare_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Return the keys whose rows differ between two snapshots in `compare_cols` (default: all non-key columns).

    `action` is 'insert', 'delete' or 'update'. The `old` and `new` structs hold each row version, or null if absent.
    """
    on = as_list(on)
    value_cols = [name for name in before_df.columns if name not in on]
    old_df, new_df = (
        df.select(*on, struct(*value_cols).alias(name))
        for name, df in (("old", before_df), ("new", after_df))
    )
    is_unchanged = " and ".join(
        f"old.{name} <=> new.{name}" for name in compare_cols or value_cols
    )
    action = first_matching_label(
        {
            "insert": "old is null",
            "delete": "new is null",
            "update": f"not ({is_unchanged})",
        }
    )
    return (
        old_df.join(new_df, on, "full")
        .select(*on, action.alias("action"), "old", "new")
        .filter("action is not null")
    )


def update_where(
    df: DataFrame, condition: Column | str, assignments: Mapping[str, object]
) -> DataFrame:
    """Set columns to constants or expressions on rows that match `condition`, preserving column types."""
    condition, dtypes = to_column(condition), dict(df.dtypes)
    return df.withColumns(
        {
            name: when(condition, lit(value).cast(dtypes[name])).otherwise(col(name))
            for name, value in assignments.items()
        }
    )


def update_from(
    target_df: DataFrame,
    updates_df: DataFrame,
    on: Keys,
    flag_col: str,
    where: Column | str | None = None,
) -> DataFrame:
    """Overwrite columns with the values in `updates_df`, including nulls, on matching rows that satisfy `where`.

    `updates_df` must have one row per key. The non-null `flag_col` marks the updated rows. Rows that do not
    satisfy `where` bypass the join, so they are not shuffled.
    """
    if where is not None:
        is_eligible = to_column(where)
        ineligible_df = target_df.filter(differs(is_eligible, lit(True))).withColumn(
            flag_col, lit(False)
        )
        return update_from(
            target_df.filter(is_eligible), updates_df, on, flag_col
        ).unionByName(ineligible_df)
    on = as_list(on)
    update_cols = [name for name in updates_df.columns if name not in on]
    joined_df = lookup(
        target_df, updates_df.select(*on, struct(*update_cols).alias("_new")), on
    )
    update_exprs = {
        name: expr(f"nvl2(_new, _new.{name}, {name})") for name in update_cols
    }
    return joined_df.withColumns({**update_exprs, flag_col: isnotnull("_new")}).select(
        *target_df.columns, flag_col
    )
