"""Tests for report and audit jobs against hand-computed results."""

from datetime import date, datetime

from shelfledger.jobs import corrections, deliveries, invoices, keyed_tables, picking
from shelfledger.streaming import uploads
from tests.support import make_file_lines, make_price_rows, rows, make_bin_row


def test_price_list_audit_checks_default_and_customer_specific_prices(spark, tables):
    data = tables(
        item_master=[
            {"item_code": "tea-20"},
            {"item_code": "salt-5"},
            {"item_code": "tea", "has_variants": 1},
        ],
        price_list=[
            *make_price_rows("tea-20", 15, 20),
            *make_price_rows("tea-20", 22, 21, "shop"),
            *make_price_rows("salt-5", 0, None),
        ],
    )
    assert rows(
        corrections.price_list_audit(spark, data),
        "item_code",
        "customer_name",
        "problem",
    ) == [
        ("salt-5", None, "no_retail_price"),
        ("salt-5", None, "not_positive"),
        ("tea-20", "shop", "purchase_above_retail"),
        ("tea-20", "shop", "retail_above_mrp"),
    ]


def test_correction_requires_exactly_one_credit_note_and_one_invoice(spark, tables):
    posted_doc_types = {
        "whole": ["CN", "SI"],
        "half": ["CN"],
        "twice": ["CN", "SI", "CN", "SI"],
    }
    notes = [
        f"Wrong Price Adjust {kind} of [{original}]"
        for original, kinds in posted_doc_types.items()
        for kind in kinds
    ]
    data = tables(
        invoices=[
            {"doc_name": str(n), "print_note_reference": note}
            for n, note in enumerate(notes)
        ]
    )
    unpaired_df = corrections.unpaired_price_adjustments(spark, data)
    assert rows(unpaired_df, "original", "problem") == [
        ("half", "half_posted"),
        ("twice", "repeated"),
    ]


def test_tax_is_aggregated_by_local_month_and_audited_against_item_rate(spark, tables):
    base_line = {"item_code": "tea", "amount": 118}
    data = tables(
        invoices=[
            {"doc_name": "march"},
            {"doc_name": "april", "creation": "2023-03-31 18:30:00"},
        ],
        invoice_lines=[
            {**base_line, "parent": "march", "net_amount": 100, "gst_percentage": 18},
            {**base_line, "parent": "april", "net_amount": 118},
        ],
        item_master=[{"item_code": "tea", "gst_percentage": 18}],
    )
    summary_df = invoices.tax_summary(spark, data).filter(
        "summary_level != 'warehouse'"
    )
    assert rows(
        summary_df, "summary_level", "tax_month", "gst_percentage", "tax_value"
    ) == [
        ("all", None, None, 18),
        ("month", "2023-03", None, 18),
        ("month", "2023-04", None, 0),
        ("rate", "2023-03", 18, 18),
        ("rate", "2023-04", None, 0),
    ]
    assert rows(
        invoices.tax_rate_audit(spark, data),
        "billed_percentage",
        "tax_billed",
        "tax_due",
    ) == [(None, 0, 18)]


def test_reverting_to_earlier_price_starts_new_period(spark, tables):
    rates_by_day = {1: [10], 5: [10, 12], 6: [12, 12, 10], 9: [10]}
    data = tables(
        invoices=[
            {"doc_name": str(day), "creation": f"2023-03-0{day}"}
            for day in rates_by_day
        ],
        invoice_lines=[
            {"parent": str(day), "item_code": "tea", "rate": rate}
            for day in rates_by_day
            for rate in rates_by_day[day]
        ],
    )
    periods_df = invoices.billed_price_periods(spark, data)
    assert rows(
        periods_df,
        "day(first_day)",
        "day(last_day)",
        "rate",
        "billing_days",
        "previous_rate",
    ) == [
        (1, 5, 10, 2, None),
        (6, 6, 12, 1, 10),
        (9, 9, 10, 1, 12),
    ]


def test_fill_rate_caps_delivered_quantity_per_request(spark, tables):
    data = tables(
        item_requests=[
            {"doc_name": name, "qty": 4} for name in ("over", "part", "none")
        ],
        delivery_notes=[
            {
                "doc_name": "d",
                "note_lines": [
                    {"item_request": "over", "qty": 9},
                    {"item_request": "part", "qty": 2},
                ],
            }
        ],
    )
    assert rows(deliveries.request_fill_rate(spark, data)) == [
        (None, date(2023, 3, 20), 3, 1, 1, 12, 6, 0.5)
    ]


def test_detects_misrouted_container_lines(spark, tables):
    lines = [{"item_request_ref": name} for name in ("here", "there", "lost")]
    data = tables(
        containers=[
            {"doc_name": "tote", "destination": "s1", "container_lines": lines}
        ],
        item_requests=[
            {"doc_name": "here", "destination": "s1"},
            {"doc_name": "there", "destination": "s2"},
        ],
    )
    misrouted_df = picking.misrouted_container_lines(spark, data)
    assert rows(misrouted_df, "line_no", "problem") == [
        (2, "other_destination"),
        (3, "unknown_request"),
    ]


def test_reports_duplicate_bin_keys(spark, tables):
    data = tables(
        bins=[
            make_bin_row("a", 1),
            make_bin_row("a", 1) | {"doc_name": "second"},
            make_bin_row("a", 1, "PICK-B"),
        ]
    )
    violations_df = keyed_tables.validate_table_keys(spark, data)
    assert rows(violations_df) == [
        ("bins", '{"warehouse":"PICK-A","item_code":"a"}', 2)
    ]


def test_alert_requires_minimum_request_count_and_25_percent_failure_rate(
    spark, tables
):
    def make_responses(job, count, failures):
        return [
            {
                "job": job,
                "status": 500 if n < failures else 200,
                "started_ms": 300_000 + n,
            }
            for n in range(count)
        ]

    lines = make_file_lines(
        "responses",
        *make_responses("bad", 12, 3),
        *make_responses("few", 9, 9),
        *make_responses("fine", 13, 3),
    )
    windows_df = uploads.stream_request_failure_alerts(
        spark, tables(input_files=lines + lines)
    )
    window_start = datetime(1970, 1, 1, 0, 5)
    assert rows(windows_df) == [
        ("bad", window_start, 12, 3, True),
        ("few", window_start, 9, 9, False),
        ("fine", window_start, 13, 3, False),
    ]
