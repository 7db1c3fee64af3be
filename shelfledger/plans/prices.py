"""Look up list prices and audit billed lines against them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    regexp_extract,
)

from shelfledger.functions.columns import all_matching_labels, first_matching_label
from shelfledger.functions.numbers import round_document_total, number
from shelfledger.operators.dedupe import top_per_group
from shelfledger.operators.joins import flag_matching_keys, lookup
from shelfledger.plans.invoices import filter_submitted, with_header_columns
from shelfledger.schemas import MONEY
from shelfledger.session import materialize

# The two price lists: what a store pays, and what its shoppers pay.
PURCHASE_PRICE_LIST = "Franchisee Purchase Price"
RETAIL_PRICE_LIST = "Retail Sale Price"

IS_PRICE_MISMATCH = "not (rate <=> list_rate and retail_rate <=> list_retail_rate)"
WRONG_PRICE = "wrong_price"

# A line can only be corrected if none of these values is missing.
UNPRICED_CHECKS = {
    "no_quantity": "qty is null",
    "no_rate": "rate is null",
    "no_purchase_price": "list_rate is null",
    "no_retail_price": "list_retail_rate is null",
}

# Target number of customer prices per *sheet*: a hash bucket stored as one row, along with the item's default prices.
PRICES_PER_SHEET = 32

_SHEET_INDEX_EXPR = "pmod(hash(customer_name), coalesce(sheets, 1))"


def get_latest_prices(price_list: DataFrame) -> DataFrame:
    """Return the latest price on each list per item and customer. Rows with a null customer hold the default prices."""

    def latest_rate_expr(list_name: str) -> str:
        return f"max_by(rate, if(list_name = '{list_name}', price_id, null))"

    return price_list.groupBy("item_code", "customer_name").agg(
        expr(f"{latest_rate_expr(PURCHASE_PRICE_LIST)} as list_rate"),
        expr(f"{latest_rate_expr(RETAIL_PRICE_LIST)} as list_retail_rate"),
    )


def sheet_counts(price_list: DataFrame) -> DataFrame:
    """Return the bucket count (`sheets`) of items that need more than one. The result is small enough to broadcast."""
    prices_by_item = price_list.filter("customer_name is not null").groupBy("item_code")
    return prices_by_item.agg(
        expr(f"int(ceil(count(*) / {PRICES_PER_SHEET})) as sheets")
    ).filter("sheets > 1")


def price_sheets(price_list: DataFrame, counts: DataFrame) -> DataFrame:
    """Bucket the latest prices by item and `sheet`, with the item's `default_prices` and a customer map `own_prices`."""
    prices = get_latest_prices(price_list).join(counts, "item_code", "left")
    bucket_expr = f"explode(if(customer_name is null, sequence(0, coalesce(sheets, 1) - 1), array({_SHEET_INDEX_EXPR}))) as sheet"
    bucketed = prices.selectExpr(
        "item_code",
        bucket_expr,
        "customer_name",
        "struct(list_rate, list_retail_rate) as rates",
    )
    customer_prices_expr = (
        "collect_list(if(customer_name is null, null, struct(customer_name, rates)))"
    )
    return bucketed.groupBy("item_code", "sheet").agg(
        expr("max(if(customer_name is null, rates, null)) as default_prices"),
        expr(f"map_from_entries({customer_prices_expr}) as own_prices"),
    )


def with_list_prices(lines: DataFrame, price_list: DataFrame) -> DataFrame:
    """Add `list_rate` and `list_retail_rate`, each using the customer-specific price and falling back to the default."""
    counts = materialize(sheet_counts(price_list))
    return with_sheet_prices(lines, price_sheets(price_list, counts), counts)


def with_sheet_prices(
    lines: DataFrame, sheets: DataFrame, counts: DataFrame
) -> DataFrame:
    """Like `with_list_prices`, but takes the precomputed output of `price_sheets` and `sheet_counts`.

    A line's customer-specific and default prices are in the same bucket, so lines are shuffled at most once for both.
    """
    bucketed_lines = lines.join(counts, "item_code", "left").selectExpr(
        *lines.columns, f"{_SHEET_INDEX_EXPR} as sheet"
    )
    rate_columns = ("list_rate", "list_retail_rate")
    rate_exprs = [
        f"coalesce(own_prices[customer_name].{rate}, default_prices.{rate}) as {rate}"
        for rate in rate_columns
    ]
    return lookup(bucketed_lines, sheets, ["item_code", "sheet"]).selectExpr(
        *lines.columns, *rate_exprs
    )


def with_item_prices(df: DataFrame, price_list: DataFrame, item_code: str) -> DataFrame:
    """Like `with_list_prices`, but for rows of a single item, so the default prices come from a scalar subquery."""
    prices = get_latest_prices(price_list.filter(col("item_code") == item_code)).drop(
        "item_code"
    )
    default_prices = (
        prices.filter("customer_name is null")
        .selectExpr("max(struct(list_rate, list_retail_rate))")
        .scalar()
    )
    fallbacks = {
        name: coalesce(name, f"default.{name}")
        for name in ("list_rate", "list_retail_rate")
    }
    joined = lookup(df, prices, "customer_name").withColumns(
        {"item_code": lit(item_code), "default": default_prices}
    )
    return joined.withColumns(fallbacks).drop("default")


def select_billed_lines(invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the lines of the given invoices with the columns needed for a price audit."""
    billed = lines.select(
        "line_id", "parent", "idx", "item_code", "qty", "rate", "retail_rate"
    )
    return with_header_columns(billed, invoices, "customer_name", "is_return")


def build_priced_lines(
    invoices: DataFrame, lines: DataFrame, price_list: DataFrame
) -> DataFrame:
    """Return the lines of the given invoices with both the billed prices and the customer's list prices."""
    return with_list_prices(select_billed_lines(invoices, lines), price_list)


def with_audit_finding(priced_lines: DataFrame) -> DataFrame:
    """Add `finding`: the first failed missing-value check, else 'wrong_price' on a list price mismatch, else null."""
    return priced_lines.withColumn(
        "finding",
        first_matching_label({**UNPRICED_CHECKS, WRONG_PRICE: IS_PRICE_MISMATCH}),
    )


def filter_mispriced_lines(priced_lines: DataFrame) -> DataFrame:
    """Return lines where either billed price differs from its list price, including when the list price is missing."""
    return priced_lines.filter(IS_PRICE_MISMATCH).select(
        "line_id",
        "parent",
        "customer_name",
        "item_code",
        "qty",
        "rate",
        "retail_rate",
        "list_rate",
        "list_retail_rate",
    )


def rank_overbilled_items(
    invoices: DataFrame, lines: DataFrame, price_list: DataFrame, top_n: int
) -> DataFrame:
    """Return each store's `top_n` most overcharged items. Undercharges and returns offset the excess."""
    submitted = filter_submitted(invoices).filter("customer_name is not null")
    overcharges = (
        build_priced_lines(submitted, lines, price_list)
        .filter("qty is not null and rate != list_rate")
        .groupBy("customer_name", "item_code")
        .agg(
            expr("count(*) as wrong_lines"),
            round_document_total("qty * (rate - list_rate)").alias("excess"),
        )
        .filter("excess > 0")
    )
    ranked = top_per_group(
        overcharges, "customer_name", [desc("excess"), "item_code"], top_n, "item_rank"
    )
    return ranked.select(
        "customer_name", "item_rank", "item_code", "wrong_lines", "excess"
    )


def validate_price_list(price_list: DataFrame, item_master: DataFrame) -> DataFrame:
    """Return price problems that would cause incorrect bills or prevent billing, per item and customer.

    Each variant is checked at its default prices (null customer) and at every customer-specific price.
    """
    variants = item_master.filter("has_variants != 1").selectExpr(
        "item_code", "string(null) as customer_name"
    )
    price_keys = variants.unionByName(
        price_list.select("item_code", "customer_name")
    ).distinct()
    mrp = number(regexp_extract("item_code", r"-([^-]+)\z", 1), MONEY)
    price_checks = {
        "unknown_item": "not known",
        "no_purchase_price": "list_rate is null",
        "no_retail_price": "list_retail_rate is null",
        "not_positive": "least(list_rate, list_retail_rate) <= 0",
        "purchase_above_retail": "list_rate > list_retail_rate",
        "retail_above_mrp": col("list_retail_rate") > mrp,
    }
    flagged = flag_matching_keys(
        with_list_prices(price_keys, price_list), item_master, "item_code", "known"
    )
    return flagged.select(
        "item_code",
        "customer_name",
        explode(all_matching_labels(price_checks)).alias("problem"),
        "list_rate",
        "list_retail_rate",
    )
