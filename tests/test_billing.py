from decimal import Decimal

import pytest

from shelfledger import Locations
from shelfledger.jobs import corrections, deliveries, invoices
from tests.support import (
    crash_at_publishing,
    make_file_lines,
    read_json_output,
    line,
    read_output,
    make_price_rows,
    rows,
)


@pytest.fixture
def misbilled(tables):
    dsd_fields = {"dsd_reference": "x", "customer_name": "shop"}
    return tables(
        invoices=[
            {"doc_name": "dear", **dsd_fields},
            {"doc_name": "retail only", **dsd_fields},
            {"doc_name": "clean", **dsd_fields},
            {"doc_name": "own price", **dsd_fields, "customer_name": "favourite"},
            {"doc_name": "return", "is_return": 1},
        ],
        invoice_lines=[
            line("dear", 1.5, 12, idx=2),
            line("dear", 0.5, 12, idx=1),
            line("dear", 1, 12, item_code="unlisted"),
            line("dear", None, 12),
            line("retail only", 2, 10, retail_rate=16),
            line("clean", 2, 10),
            line("own price", 2, 10),
            line("return", -2, 12),
        ],
        price_list=[
            *make_price_rows("tea", 11, 15),
            *make_price_rows("tea", 10, None),
            *make_price_rows("tea", 9, None, "favourite"),
        ],
    )


def test_audit_candidates_are_deduplicated_and_window_is_half_open(spark, tables):
    data = tables(
        invoices=[
            {
                "doc_name": "at start",
                "creation": "2023-03-19 18:30:00",
                "dsd_reference": " ",
            },
            {
                "doc_name": "at end",
                "creation": "2023-03-21 18:30:00",
                "dsd_reference": "x",
            },
            {"doc_name": "both", "dsd_reference": "x", "delivery_challan": "note"},
            {
                "doc_name": "billed later",
                "creation": "2023-04-01",
                "delivery_challan": "note",
            },
            {"doc_name": "blank", "dsd_reference": ""},
        ],
        delivery_notes=[{"doc_name": "note"}],
    )
    assert rows(
        corrections.audit_candidates(spark, data), "doc_name", "via_delivery", "via_dsd"
    ) == [
        ("at start", False, True),
        ("billed later", True, False),
        ("both", True, True),
    ]
    custom_window_df = corrections.audit_candidates(
        spark, data, window=("2023-03-21", "2023-03-22"), zone="UTC"
    )
    assert rows(custom_window_df, "doc_name") == [("at end",)]


def test_invoice_correction_publishes_both_documents_atomically(
    spark, misbilled, tmp_path
):
    output_dir = tmp_path / "correct_invoice_prices"
    with crash_at_publishing(output_dir.name):
        corrections.correct_invoice_prices(
            spark, misbilled, tmp_path, warehouse="HUB-B"
        )
    assert not output_dir.exists()

    corrected_df = corrections.correct_invoice_prices(
        spark, misbilled, tmp_path, warehouse="HUB-B"
    )
    assert rows(corrected_df.drop("customer_name")) == [
        ("dear", 2, -24, 20, 4),
        ("own price", 1, -20, 18, 2),
        ("retail only", 1, -20, 20, 0),
    ]
    documents = read_output(
        spark,
        output_dir / "documents",
        "original",
        "print_note_reference",
        "source_warehouse",
        "grand_total",
    )
    assert len(documents) == 6
    assert documents[:2] == [
        ("dear", "Wrong Price Adjust CN of [dear]", "HUB-B", -24),
        ("dear", "Wrong Price Adjust SI of [dear]", "HUB-B", 20),
    ]
    assert read_output(spark, output_dir / "quarantine", "line_id", "reason") == [
        (3, "no_purchase_price"),
        (4, "no_quantity"),
    ]
    assert read_output(spark, output_dir / "report") == [(3, 4, -64, 58, 6)]
    assert corrections.correct_invoice_prices(
        spark, misbilled, posted=[output_dir / "corrections"]
    ).isEmpty()


def test_mispriced_credit_note_is_charged_back(spark, misbilled):
    assert rows(corrections.correct_credit_note_prices(spark, misbilled)) == [
        ("return", None, 1, -20, 24, -4)
    ]


def test_posting_requests_preserve_invoice_line_order(spark, misbilled, tmp_path):
    corrections.correction_document_lines(spark, misbilled, tmp_path)
    requests = read_json_output(tmp_path / "correction_document_lines/requests")
    items = {
        request["print_note_reference"]: [
            (i["qty"], i["rate"]) for i in request["items"]
        ]
        for request in requests
    }
    assert len({request["document_id"] for request in requests}) == 8
    assert items["Wrong Price Adjust CN of [dear]"] == [(-0.5, 12), (-1.5, 12)]
    assert items["Wrong Price Adjust SI of [return]"] == [(2, 12)]


def test_original_line_and_corrections_sum_to_list_price(spark, small):
    corrections_df = corrections.correction_document_lines(spark, small).selectExpr(
        "line_id", "qty * rate as value"
    )
    joined_df = (
        corrections_df.groupBy("line_id")
        .sum("value")
        .join(corrections.mispriced_lines(spark, small), "line_id")
    )
    assert set(rows(joined_df, "qty * rate + `sum(value)` = qty * list_rate")) == {
        (True,)
    }


def test_log_totals_are_summed_without_rounding_error(spark, tmp_path):
    # Maps position to (mispriced line count, credit note total, invoice total). Position 5 needed no correction.
    entries = {
        1: (19, -3599.97, 4267.20),
        2: (7, -523.10, 552.86),
        3: (1, -1333.36, 1306.69),
        4: (3, -1306.46, 1471.32),
        6: (5, -5377.59, 6693.04),
        7: (3, -160.27, 190.14),
        8: (4, -120.04, 154.27),
        9: (2, -1401.15, 1551.01),
        10: (2, -13447.88, 13813.58),
        11: (11, -1211.81, 1258.18),
        12: (12, -1937.29, 3288.69),
        13: (5, -884.61, 1513.64),
        14: (8, -752.17, 976.28),
        15: (1, -51.31, 63.92),
        16: (2, -70.75, 92.97),
        17: (18, -1589.67, 2013.68),
        18: (51, -12939.19, 14593.79),
        19: (21, -9537.75, 13763.26),
        20: (1, -100.96, 117.78),
        21: (3, -200.60, 229.96),
        22: (4, -356.33, 486.70),
        23: (3, -210.14, 270.69),
    }
    log_lines = []
    for position in range(1, 24):
        log_lines.append(f"[old{position}] {position}/23 | Started")
        if position in entries:
            mispriced_count, credit_total, invoice_total = entries[position]
            log_lines += [
                f"[old{position}] {position}/23 | Wrong items {mispriced_count}",
                f"[cn{position}] {position}/23 | CN creation completed - [cn{position}]: Grand Total = {credit_total}",
                f"[cn{position}] {position}/23 | Correct SI creation completed - [si]: Grand Total = {invoice_total}",
            ]
        log_lines.append(
            f"[cn{position}] {position}/23 | Completed in 0:00:10.500000 Total time till now 0:07:10"
        )
    (tmp_path / "run.log").write_text(
        "\n".join([*log_lines, "Total Excess Billed = -11557.250000000007"])
    )
    data = Locations(run_log_files=tmp_path / "run.log")

    expected_totals = (
        22,
        186,
        Decimal("-57112.40"),
        Decimal("68669.65"),
        Decimal("-11557.25"),
    )
    assert rows(corrections.correction_log_totals(spark, data).drop("file_path")) == [
        expected_totals
    ]
    restart_points_df = corrections.correction_log_restart_points(spark, data)
    assert rows(restart_points_df.drop("file_path")) == [(23, 23, None, 0, "agrees")]


def test_interrupted_run_log_reports_restart_point(spark, tables):
    log_lines = [
        "[a] 1/4 | Completed in 1:00:02",
        "[b] 2/4 | Started",
        "[cn] 2/4 | CN creation completed - [cn]: Grand Total = -5",
        "[c] 3/4 | Completed in 0:00:00.250000",
    ]
    data = tables(input_files=make_file_lines("run_log", *log_lines))
    assert rows(
        corrections.correction_log_report(spark, data),
        "doc_position",
        "document",
        "cn_name",
        "seconds",
    ) == [
        (1, None, None, 3602),
        (2, "b", "cn", None),
        (3, None, None, Decimal("0.25")),
    ]
    assert rows(
        corrections.correction_log_restart_points(spark, data).drop("file_path")
    ) == [(4, 2, 2, 1, "missing")]


@pytest.fixture
def open_notes(tables):
    stale_line = {
        "item_code": "tea",
        "qty": 2,
        "container": "tote",
        "rate": 12,
        "retail_rate": 118,
    }
    note = {"docstatus": 0, "grand_total": 24, "note_lines": [stale_line]}
    return tables(
        delivery_notes=[
            {**note, "doc_name": "open twice", "recon_completed": [0, None, 0]},
            {**note, "doc_name": "untracked"},
            {
                **note,
                "doc_name": "after cutoff",
                "recon_completed": [0],
                "creation": "2023-03-21 09:33:12.433",
            },
            {**note, "doc_name": "no lines", "recon_completed": [0], "note_lines": []},
            {
                **note,
                "doc_name": "unpriced",
                "recon_completed": [0],
                "note_lines": [stale_line, {**stale_line, "item_code": "?"}],
            },
        ],
        price_list=make_price_rows("tea", 10, 118),
        item_master=[{"item_code": "tea", "gst_percentage": 18}],
    )


def test_repricing_rebuilds_entire_notes_and_is_idempotent(spark, open_notes, tmp_path):
    lines_df = deliveries.reprice_delivery_notes(spark, open_notes, tmp_path)
    output_dir = tmp_path / "reprice_delivery_notes"
    assert rows(lines_df) == [
        ("open twice", 1, "tea", 2, "tote", None, 10, 118, 18, True)
    ]
    assert read_output(
        spark, output_dir / "quarantine", "doc_name", "line_no", "reason"
    ) == [("unpriced", 2, "no_purchase_price")]
    columns = [
        "doc_name",
        "docstatus",
        "note_lines.rate",
        "grand_total",
        "retail_net_total",
        "retail_grand_total",
    ]
    assert read_output(spark, output_dir / "delivery_notes", *columns) == [
        ("after cutoff", 0, [12], 24, None, None),
        ("no lines", 1, [], 0, 0, 0),
        ("open twice", 1, [10], 20, 200, 236),
        ("unpriced", 0, [12, 12], 24, None, None),
        ("untracked", 0, [12], 24, None, None),
    ]
    rerun_df = deliveries.reprice_delivery_notes(
        spark, Locations(open_notes, delivery_notes=output_dir / "delivery_notes")
    )
    assert rows(rerun_df, "price_changed") == [(False,)]


def test_repricing_report_shows_old_and_new_prices(spark, open_notes, tmp_path):
    report_df = deliveries.repricing_report(spark, open_notes, tmp_path)
    output_dir = tmp_path / "repricing_report"
    assert rows(report_df.drop("customer_name")) == [
        ("no lines", 0, 0, 24, 0, 24),
        ("open twice", 1, 1, 24, 20, 4),
    ]
    assert read_output(spark, output_dir / "changed_lines", "old_rate", "new_rate") == [
        (12, 10)
    ]
    assert read_output(
        spark, output_dir / "report", "total_before", "total_after", "delta"
    ) == [(48, 20, 28)]


def test_export_limit_reports_truncated_row_count(spark, open_notes, tmp_path):
    latest_df = deliveries.newest_open_deliveries(spark, open_notes, tmp_path, limit=3)
    assert rows(latest_df, "row_no", "doc_name") == [
        (1, "after cutoff"),
        (2, "no lines"),
        (3, "open twice"),
    ]
    assert read_output(
        spark, tmp_path / "newest_open_deliveries/report", "listed", "cut_off"
    ) == [(3, 1)]


def test_invalid_line_fails_entire_invoice(spark, tables, tmp_path):
    line_fields = {"retail_rate": 118, "amount": 212.40, "net_amount": 180}
    data = tables(
        invoices=[
            {"doc_name": name, "net_total": 180}
            for name in ("good", "no lines", "untaxed")
        ],
        invoice_lines=[
            line("good", 2, 106.2, gst_percentage=18, **line_fields),
            line("untaxed", 2, 106.2, gst_percentage=18, **line_fields),
            line("untaxed", 2, 106.2, **line_fields),
        ],
    )
    assert rows(invoices.recompute_retail_totals(spark, data, tmp_path)) == [
        ("good", "ok", 200, Decimal("32.4"), 236, -20),
        ("no lines", "ok", 0, 0, 0, 180),
        ("untaxed", "failed", None, None, None, None),
    ]
    output_dir = tmp_path / "recompute_retail_totals"
    assert read_output(spark, output_dir / "failed") == [("untaxed", "unusable_line")]
    assert read_output(
        spark,
        output_dir / "lines",
        "line_id",
        "retail_net_rate",
        "retail_net_amount",
        "gst_amount",
    ) == [
        (1, 100, 200, Decimal("32.4")),
        (2, None, None, None),
        (3, None, None, None),
    ]


def test_tax_reversals_round_half_even_and_are_idempotent(spark, tables, tmp_path):
    data = tables(
        price_list=make_price_rows("ROLL", 30, 35),
        input_files=make_file_lines("customers", "name,short", "shop,SH"),
    )
    options = {
        "amounts": [("shop", 10.5), ("other", 11.5), ("shop", "n/a"), (None, 1)],
        "placeholder": "ROLL",
    }
    notes_df = invoices.tax_reversal_credit_notes(
        spark, data, tmp_path, year="FY30", **options
    )
    assert rows(
        notes_df,
        "seq",
        "print_note_reference",
        "rounded_grand_total",
        "retail_grand_total",
    ) == [
        (1, "TCS reversal FY30 SH", -40, Decimal("-45.5")),
        (2, None, -42, Decimal("-46.5")),
    ]
    output_dir = tmp_path / "tax_reversal_credit_notes"
    assert (
        read_output(spark, output_dir / "credit_notes", "items")
        == [([("ROLL", -1, 30, 35)],)] * 2
    )
    assert read_output(spark, output_dir / "quarantine", "seq", "reason") == [
        (3, "bad_amount"),
        (4, "no_customer"),
    ]
    rerun_df = invoices.tax_reversal_credit_notes(
        spark, data, year="FY30", posted=[output_dir / "credit_notes"], **options
    )
    assert rerun_df.isEmpty()


def test_duplicate_invoices_require_same_multiset_of_lines(spark, tables):
    lines_by_time = {
        "10:00:00": [(1, 5), (2, 5), (2, 5)],
        "11:00:00": [(2, 5), (1, 5), (2, 5)],
        "12:00:01": [(2, 5), (2, 5), (1, 5)],
        "12:00:02": [(2, 5), (1, 5), (1, 5)],
        "13:00:00": [(5, None)],
        "13:00:01": [(None, 0.005)],
    }
    data = tables(
        invoices=[
            {
                "doc_name": time,
                "customer_name": "shop",
                "creation": f"2023-03-01 {time}",
            }
            for time in lines_by_time
        ],
        invoice_lines=[
            line(time, *values)
            for time, lines in lines_by_time.items()
            for values in lines
        ],
    )
    duplicates_df = invoices.double_posted_invoices(spark, data)
    assert rows(duplicates_df, "doc_name", "repeats", "gap_seconds") == [
        ("11:00:00", "10:00:00", 3600)
    ]
