"""Repair stale item links and duplicate products caused by interrupted or repeated uploads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, expr, lit

from shelfledger.functions.columns import first_matching_label
from shelfledger.operators.changes import update_from
from shelfledger.operators.dedupe import keep_last
from shelfledger.operators.joins import flag_matching_keys, listed, lookup, unlisted
from shelfledger.operators.unions import stacked
from shelfledger.sources.keyvalue import (
    KEY_COLUMNS,
    SNAPSHOT_COLUMNS,
    update_items,
    with_attributes,
)

# Tables whose range key references a product, mapped to the prefix that precedes the product id.
PRODUCT_KEY_PREFIXES = {"order_items": "", "rules": "PRODUCT#"}

_MERGE_STEP_COLUMNS = [*KEY_COLUMNS, "action", "old_id", "new_id"]


def confirmed_links(variants: DataFrame) -> DataFrame:
    """Return the ids of the latest app variant per `item_code`, provided that variant has a product id."""
    latest_variants = keep_last(
        variants.filter("erpId != ''").select("erpId", "seq", "productId", "hash_key"),
        "erpId",
    )
    return latest_variants.filter("productId != ''").selectExpr(
        "erpId as item_code", "struct(productId, hash_key) as app"
    )


def relink_items(item_master: DataFrame, links: DataFrame) -> DataFrame:
    """Update items with their confirmed ids where available, recording the `action` taken and the previous ids."""
    had_no_link = "coalesce(old_variant_id, '') = ''"
    action_rules = {
        "unlinked": f"app is null and {had_no_link}",
        "unconfirmed": "app is null",
        "kept": "old_product_id = app.productId and old_variant_id = app.hash_key",
        "linked": had_no_link,
        "relinked": "true",
    }
    items_with_old_ids = item_master.selectExpr(
        "*", "product_id_sp as old_product_id", "variant_id_sp as old_variant_id"
    )
    updated_cols = {
        "product_id_sp": coalesce("app.productId", "old_product_id"),
        "variant_id_sp": coalesce("app.hash_key", "old_variant_id"),
        "action": first_matching_label(action_rules),
    }
    return (
        items_with_old_ids.join(links, "item_code", "left")
        .withColumns(updated_cols)
        .drop("app")
    )


def _get_latest_records(snapshot: DataFrame, keys: list[str]) -> DataFrame:
    return keep_last(snapshot.select(*KEY_COLUMNS, "seq", "attrs"), keys)


def find_superseded_products(snapshot: DataFrame) -> DataFrame:
    """Map each duplicate product (`old_id`) to the latest product with the same `erpId` (`new_id`)."""
    products = with_attributes(
        _get_latest_records(snapshot, ["hash_key"]), "products"
    ).filter("erpId != ''")
    canonical_ids = products.groupBy("erpId").agg(
        expr("max_by(hash_key, seq) as new_id")
    )
    duplicates = lookup(products, canonical_ids, "erpId").filter("hash_key != new_id")
    return duplicates.selectExpr(*KEY_COLUMNS, "hash_key as old_id", "new_id")


def plan_merge_steps(
    superseded_products: DataFrame,
    snapshots: dict[str, DataFrame],
    item_master: DataFrame,
) -> DataFrame:
    """Plan an action for each record that references a superseded product. `snapshots` is keyed by table name."""
    id_mapping = superseded_products.select("old_id", "new_id")
    repoint_action = lit("repoint")
    variants = with_attributes(
        _get_latest_records(snapshots["variants"], KEY_COLUMNS), "variants"
    ).withColumnRenamed("productId", "old_id")
    items = item_master.selectExpr(
        "item_code as hash_key", "'' as range_key", "product_id_sp as old_id"
    )
    steps_by_table = {
        "products": superseded_products.withColumn("action", lit("delete")),
        "variants": variants.join(id_mapping, "old_id").withColumn(
            "action", repoint_action
        ),
        "item_master": items.join(id_mapping, "old_id").withColumn(
            "action", repoint_action
        ),
        **{
            table: _plan_key_updates(snapshots[table], id_mapping, prefix)
            for table, prefix in PRODUCT_KEY_PREFIXES.items()
        },
    }
    return stacked(
        *[
            df.select(lit(table).alias("table_name"), *_MERGE_STEP_COLUMNS)
            for table, df in steps_by_table.items()
        ]
    )


def _plan_key_updates(
    snapshot: DataFrame, id_mapping: DataFrame, prefix: str
) -> DataFrame:
    """Plan a rekey for the latest record targeting each unused key, and mark all other candidates as conflicts."""
    old_key, new_key = (concat(lit(prefix), id_col) for id_col in ("old_id", "new_id"))
    records = snapshot.groupBy(*KEY_COLUMNS).agg(F.max("seq").alias("seq"))
    rekey_candidates = records.join(
        id_mapping.withColumns({"range_key": old_key, "new_key": new_key}), "range_key"
    )
    target_key_cols = ["hash_key", "new_key"]
    target_keys = rekey_candidates.groupBy(*target_key_cols).agg(
        F.max("seq").alias("last")
    )
    target_keys = flag_matching_keys(
        target_keys,
        snapshot.select(KEY_COLUMNS).toDF(*target_key_cols),
        target_key_cols,
        "taken",
    )
    return lookup(rekey_candidates, target_keys, target_key_cols).withColumn(
        "action", expr("if(taken or seq < last, 'conflict', 'rekey')")
    )


def apply_merge_steps(
    steps: DataFrame, snapshots: dict[str, DataFrame], item_master: DataFrame
) -> dict[str, DataFrame]:
    """Return the updated snapshots by table name, with conflicting records moved to `quarantine`."""

    def get_table_steps(table: str) -> DataFrame:
        return steps.filter(col("table_name") == table)

    item_updates = get_table_steps("item_master").selectExpr(
        "hash_key as item_code", "new_id as product_id_sp"
    )
    variant_updates = get_table_steps("variants").selectExpr(
        *KEY_COLUMNS, "new_id as productId"
    )
    updated_snapshots = {
        "products": unlisted(
            snapshots["products"], get_table_steps("products"), "hash_key"
        ).select(SNAPSHOT_COLUMNS),
        "variants": update_items(snapshots["variants"], variant_updates, "variants"),
        "item_master": update_from(
            item_master, item_updates, "item_code", "repointed"
        ).drop("repointed"),
    }
    conflicts = []
    for table, prefix in PRODUCT_KEY_PREFIXES.items():
        joined_df = snapshots[table].join(
            get_table_steps(table).select(*KEY_COLUMNS, "action", "new_id"),
            KEY_COLUMNS,
            "left",
        )
        rekeyed_df = joined_df.withColumn(
            "range_key", coalesce(concat(lit(prefix), "new_id"), "range_key")
        )
        updated_snapshots[table] = rekeyed_df.filter(
            "not action <=> 'conflict'"
        ).select(SNAPSHOT_COLUMNS)
        conflicts.append(
            listed(
                snapshots[table],
                get_table_steps(table).filter("action = 'conflict'"),
                KEY_COLUMNS,
            ).select(SNAPSHOT_COLUMNS)
        )
    return {
        **updated_snapshots,
        "quarantine": stacked(*conflicts).withColumn("reason", lit("conflict")),
    }
