"""Build the requests for a full catalog sync, using the ids assigned by the store app.

`mirror` gives new records hash-based ids that the app does not recognize. This module replaces each with the id from
the app's response, or with a placeholder until one arrives. Requests that contain a placeholder are flagged `held`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, to_json

from shelfledger.functions.numbers import parse_integer
from shelfledger.functions.text import build_json_body, request, build_url_path
from shelfledger.operators.dedupe import keep_last
from shelfledger.operators.unions import stacked
from shelfledger.plans import mirror

REQUEST_KEY = ["entity", "erp_id"]


def assigned_ids(responses: DataFrame) -> DataFrame:
    """Return the `id` from the latest successful response for each `entity` and `erp_id`."""
    successes = (
        responses.filter(parse_integer("status") == 200)
        .select(*REQUEST_KEY, "id", "seq")
        .dropna()
    )
    return keep_last(successes, REQUEST_KEY).drop("seq")


def with_app_ids(
    variant_changes: DataFrame, product_changes: DataFrame, app_ids: DataFrame
) -> DataFrame:
    """Add the app's `product_id` and `app_variant_id` to variant changes, flagging ids that are still pending."""

    def get_entity_ids(entity: str) -> DataFrame:
        return app_ids.filter(col("entity") == entity).selectExpr(
            "erp_id", f"id as assigned_{entity}"
        )

    new_products = (
        product_changes.filter("action = 'create'")
        .join(get_entity_ids("product"), "erp_id", "left")
        .selectExpr(
            "product_id",
            "coalesce(assigned_product, concat('new-product:', erp_id)) as app_product_id",
            "assigned_product is null as product_pending",
        )
    )
    changes = variant_changes.filter("action != 'reject'").join(
        new_products, "product_id", "left"
    )
    return changes.join(get_entity_ids("variant"), "erp_id", "left").selectExpr(
        *variant_changes.drop("product_id").columns,
        "coalesce(app_product_id, product_id) as product_id",
        "product_pending is true as product_pending",
        "coalesce(variant_id, assigned_variant, concat('new-variant:', erp_id)) as app_variant_id",
        "coalesce(variant_id, assigned_variant) is null as variant_pending",
    )


def build_app_item_links(changes: DataFrame) -> DataFrame:
    """Select the ids to write to the item master from `with_app_ids` output, flagging pending ones as `held`."""
    return changes.filter(mirror.NEEDS_PRODUCT_ID).selectExpr(
        "erp_id as item_code",
        "product_id as product_id_sp",
        "app_variant_id as variant_id_sp",
        "product_pending or variant_pending as held",
    )


def build_item_link_request() -> list[Column]:
    """Build the request columns that write a row's product and variant ids to the item named by `item_code`."""
    body = build_json_body(
        product_id_sp=col("product_id_sp"), variant_id_sp=col("variant_id_sp")
    )
    return request(
        "PUT", build_url_path("api", "resource", "Item", col("item_code")), body
    )


def build_sync_requests(
    product_changes: DataFrame, variant_changes: DataFrame, links: DataFrame
) -> DataFrame:
    """Union the product, variant and item requests.

    `variant_changes` must come from `with_app_ids`, and `links` must contain only links to existing items.
    """
    json_body = {"body": to_json("body")}
    has_placeholder = expr(f"product_pending and ({mirror.NEEDS_PRODUCT_ID})").alias(
        "held"
    )
    requests_by_entity = {
        "product": mirror.build_product_requests(product_changes).withColumns(
            {**json_body, "held": lit(False)}
        ),
        "variant": mirror.variant_requests(
            variant_changes, has_placeholder
        ).withColumns(json_body),
        "item": links.select(
            col("item_code").alias("erp_id"), *build_item_link_request(), "held"
        ),
    }
    return stacked(
        *[
            df.select(lit(entity).alias("entity"), "*")
            for entity, df in requests_by_entity.items()
        ]
    )
