"""Allocate shelf stock to pending item requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, struct

from shelfledger.operators.sequencing import preceding
from shelfledger.operators.unions import stacked
from shelfledger.schemas import QTY, QTY_TOTAL, SHELF_BUCKET
from shelfledger.session import materialize

PENDING_REQUEST_FILTER = (
    "picking_status = 'Picking Requested' and picklist_name is null and qty > 0"
)


def available_bin_stock(
    bins: DataFrame, item_master: DataFrame, warehouse: str
) -> DataFrame:
    """Return a warehouse's bins with positive shelf stock, along with each item's `product_code`."""
    stocked_bins = bins.filter(
        (col("warehouse") == warehouse) & (col(SHELF_BUCKET) > 0)
    )
    products = item_master.filter("variant_of != ''").selectExpr(
        "item_code", "variant_of as product_code"
    )
    return stocked_bins.selectExpr(
        "doc_name", "item_code", f"{SHELF_BUCKET} as qty"
    ).join(products, "item_code")


def allocate_fifo(requests: DataFrame, supply: DataFrame) -> DataFrame:
    """Allocate bin stock to pending requests in FIFO order. Unfulfilled quantities have a null bin.

    A product's requests and bins each map to consecutive intervals of cumulative quantity. Each segment between
    adjacent endpoints matches one request to one bin. This needs only running totals and avoids a cross join.
    """
    pending_requests = requests.filter(PENDING_REQUEST_FILTER).select(
        "product_code", "creation", "doc_name", "destination", "qty"
    )
    endpoints = materialize(
        stacked(
            _interval_endpoints(pending_requests, "request", "creation", "destination"),
            _interval_endpoints(supply, "bin", "item_code"),
        )
    )
    running_max_aggs = {
        "previous": (F.max, "position"),
        "taker": (F.max, "request"),
        "giver": (F.max, "bin"),
    }
    segments = preceding(
        endpoints, "product_code", ["position", "request", "bin"], **running_max_aggs
    )
    return segments.filter("previous < position and previous < taker.end").selectExpr(
        "taker.doc_name as item_request",
        "if(previous < giver.end, giver.doc_name, null) as bin_name",
        "taker.destination",
        "product_code",
        "if(previous < giver.end, giver.item_code, null) as item_code",
        f"cast(position - previous as {QTY}) as qty",
    )


def _interval_endpoints(
    df: DataFrame, struct_name: str, order_col: str, *extra_cols: str
) -> DataFrame:
    """Emit each row as a struct twice: at the start and end `position` of its cumulative quantity interval."""
    cumulative_df = preceding(
        df, "product_code", [order_col, "doc_name"], before=(F.sum, "qty")
    )
    start = expr(f"cast(coalesce(before, 0) as {QTY_TOTAL})")
    end = start + col("qty")
    row_struct = struct(end.alias("end"), "doc_name", order_col, *extra_cols).alias(
        struct_name
    )
    return cumulative_df.select(
        "product_code", row_struct, explode(array(start, end)).alias("position")
    )
