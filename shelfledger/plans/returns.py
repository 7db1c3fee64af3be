"""Reconcile returned goods against each store's purchase history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfledger.operators.joins import listed
from shelfledger.operators.sequencing import preceding
from shelfledger.plans.invoices import filter_submitted, with_header_columns
from shelfledger.schemas import DOCUMENT_TOTAL, QTY_TOTAL
from shelfledger.session import materialize

_CUSTOMER_ITEM_KEY = ["customer_name", "item_code"]


def matched_returns(invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """Match each return to the latest prior sale for its customer and item, and compute the remaining net quantity.

    Sales and returns are unioned into one ordered sequence per customer and item, and each return aggregates over
    the preceding rows. This avoids joining a return to every earlier sale, and a sequence may span many tasks.
    """
    headers = filter_submitted(invoices).filter("customer_name is not null")
    lines = lines.filter("item_code is not null").select(
        "line_id", "parent", "item_code", "qty", "rate"
    )
    transactions = with_header_columns(
        lines, headers, "customer_name", "creation", "is_return"
    )
    returns = transactions.filter("is_return = 1 and qty < 0")
    sales = listed(
        transactions.filter("is_return = 0 and qty > 0"), returns, _CUSTOMER_ITEM_KEY
    )
    history = preceding(
        materialize(sales.unionByName(returns)),
        _CUSTOMER_ITEM_KEY,
        ["creation", "is_return", "line_id"],
        held=(F.sum, "qty"),
        sale=(F.max, "if(is_return = 0, struct(creation, line_id, rate), null)"),
    )
    return history.filter("is_return = 1").selectExpr(
        "line_id",
        "parent",
        *_CUSTOMER_ITEM_KEY,
        "qty",
        "rate",
        "sale.line_id as sale_line_id",
        "sale.rate as sale_rate",
        f"cast(-qty * (rate - sale.rate) as {DOCUMENT_TOTAL}) as excess_credit",
        f"cast(coalesce(held, 0) + qty as {QTY_TOTAL}) as net_qty",
    )
