"""Tests for looking up a line's customer-specific and default prices in a single join."""

import pytest

from shelfledger.jobs import corrections
from shelfledger.session import apply_default_settings
from shelfledger.streaming import billing
from tests.support import assert_matches_sql, line, make_price_rows
from tests.test_scale import get_executed_plan, written_plans


@pytest.fixture
def session(spark):
    """Return a session whose broadcast threshold fits a short item list but not the price list."""
    session = apply_default_settings(spark.newSession())
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "2k")
    return session


@pytest.fixture
def data(tables):
    """Build tables where tea and salt have enough customer-specific prices to span several price sheets.

    Salt has no default price, and milk has no customer-specific price.
    """
    stores = [f"store{i}" for i in range(120)]
    price_rows = [
        *make_price_rows("tea", 9, 14),
        *make_price_rows("tea", 10, 15),
        *make_price_rows("milk", 20, 25),
    ]
    for i, store in enumerate(stores[:100]):
        price_rows += [
            *make_price_rows("tea", i, 15, store)[: 1 + i % 2],
            *make_price_rows("salt", 10, i, store),
        ]
    price_rows += [
        row
        for i in range(1_000)
        for row in make_price_rows(f"item{i}", i, i + 1, "store0")
    ]
    price_rows += [
        row for i in range(1_000) for row in make_price_rows(f"item{i}", i, i + 2)
    ]
    invoices = [
        {"doc_name": f"to {store}", "customer_name": store} for store in [*stores, None]
    ]
    item_codes = ["tea", "salt", "milk", "item10", "unknown", None]
    lines = [
        line(invoice["doc_name"], 2, 10, item_code=code)
        for invoice in invoices
        for code in item_codes
    ]
    return tables(invoices=invoices, invoice_lines=lines, price_list=price_rows)


def count_line_shuffles_by_item(plan):
    """Count the shuffles of invoice lines on item_code in a physical plan.

    Lines are the leftmost input, so all of their operators appear above the first scan.
    """
    return plan.partition("Scan ")[0].count("Exchange hashpartitioning(item_code")


def test_streaming_price_audit_shuffles_lines_by_item_once(session, data):
    with written_plans() as plans:
        totals_df = billing.stream_price_audit(session, data)
    assert_matches_sql(totals_df, "stream_price_audit", data)
    assert {
        count_line_shuffles_by_item(plan)
        for plan in plans
        if "no_purchase_price" in plan
    } == {1}


def test_batch_price_audit_shuffles_lines_by_item_once(session, data):
    mispriced_df = corrections.mispriced_lines(session, data)
    assert count_line_shuffles_by_item(get_executed_plan(mispriced_df)) == 1
    assert_matches_sql(mispriced_df, "mispriced_lines", data)
