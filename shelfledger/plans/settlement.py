"""Apply accepted picks to the item requests they fulfil."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import zeroifnull

from shelfledger.operators.changes import update_from
from shelfledger.operators.dedupe import keep_first
from shelfledger.plans.stock import with_legs
from shelfledger.schemas import MONEY

IS_OPEN = "picking_status = 'Picking Requested'"
PICK_VOUCHER_TYPE = "Item Request"

_IS_EXPRESS = "express_checkout = '1'"


def match_picks_to_requests(
    requests: DataFrame, accepted_picks: DataFrame
) -> DataFrame:
    """Match each open request to its first accepted pick. An express checkout also counts as the second check."""
    first_picks = keep_first(accepted_picks, "item_request").withColumnRenamed(
        "item_request", "doc_name"
    )
    matched = first_picks.join(requests.filter(IS_OPEN), "doc_name", "left_semi")
    return matched.withColumn(
        "item_mrp", zeroifnull("item_mrp").cast(MONEY)
    ).selectExpr(
        "doc_name",
        f"if({_IS_EXPRESS}, 'Second Check Done', 'Picked') as picking_status",
        "seq as pick_seq",
        "item as picked_item",
        "picked as picked_qty",
        "container as container_number",
        "picked_at as picked_time",
        "picker",
        "number_of_packages",
        "item_mrp",
        f"if({_IS_EXPRESS}, picked, null) as second_check_qty",
        f"if({_IS_EXPRESS}, item_mrp, null) as second_check_mrp",
        f"if({_IS_EXPRESS}, picker, null) as second_check_user",
    )


def apply_settlements(requests: DataFrame, settled: DataFrame) -> DataFrame:
    return update_from(
        requests,
        settled.select("doc_name", "picking_status"),
        "doc_name",
        "done",
        IS_OPEN,
    ).drop("done")


def find_unused_picks(accepted_picks: DataFrame, settled: DataFrame) -> DataFrame:
    """Return the accepted picks that did not settle a request, with a `reason` column."""
    joined = accepted_picks.join(
        settled.selectExpr("doc_name as item_request", "pick_seq"),
        "item_request",
        "left",
    )
    reason = "nvl2(pick_seq, 'settled_by_earlier_pick', 'request_not_open') as reason"
    return joined.filter("not seq <=> pick_seq").selectExpr(
        *accepted_picks.drop("verdict").columns, reason
    )


def build_pick_vouchers(
    settled: DataFrame, warehouse: str, legs: Mapping[str, str]
) -> DataFrame:
    """Build one stock voucher, named after its request, for each settlement with a positive picked quantity."""
    return with_legs(
        settled.filter("picked_qty > 0"), legs, warehouse, PICK_VOUCHER_TYPE
    ).selectExpr(
        "voucher_type",
        "doc_name as voucher_doc",
        "warehouse",
        "bigint(cast(picked_time - timestamp_ntz '1970-01-01 00:00:00' as decimal(19,6)) * 1000) as posted_ms",
        "legs",
        "array(struct(picked_item as item_code, picked_qty as qty)) as items",
    )
