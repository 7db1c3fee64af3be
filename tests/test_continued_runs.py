"""A run on part of the input and a continued run on all of it come to the same as one whole run."""

import pytest

from shelfledger import Locations
from shelfledger.jobs import invoices, picking
from tests.support import WAREHOUSE_TABLES, make_file_lines, line, read_output, rows


@pytest.mark.parametrize(
    ("job", "table", "note_id"),
    [
        (invoices.tax_reversal_credit_notes, "credit_notes", "document_id"),
        (invoices.tax_reversal_requests, "requests", "note_id"),
    ],
)
def test_tax_notes_when_files_grow_and_others_are_added(
    spark, tables, tmp_path, job, table, note_id
):
    def data(**files):
        return tables(
            input_files=sum(
                (
                    make_file_lines("tax_amounts", "h", *files[name], name=name)
                    for name in files
                ),
                [],
            )
        )

    grown = data(
        a=["shop,1", "shop,1.0", "shop,2"], b=["shop,9"], c=["shop,1", "other,3"]
    )
    job(spark, data(a=["shop,1"], c=["shop,1", "other,3"]), tmp_path / "first")
    continued = job(
        spark,
        grown,
        tmp_path / "second",
        posted=[tmp_path / "first" / job.__name__ / table],
    )
    job(spark, grown, tmp_path / "whole")
    assert set(rows(continued, "seq")) == {(3,), (4,), (6,)}
    ids = {
        run: read_output(spark, tmp_path / run / job.__name__ / table, note_id)
        for run in ("first", "second", "whole")
    }
    assert sorted(ids["first"] + ids["second"]) == ids["whole"]


def test_half_a_containers_snapshot_is_refused(spark, tables, tmp_path):
    data = tables(**WAREHOUSE_TABLES)
    picking.apply_picks(spark, data, tmp_path)
    with pytest.raises(ValueError, match="give container_lines"):
        picking.apply_picks(
            spark, Locations(data, containers=tmp_path / "apply_picks/containers")
        )


def test_recomputed_invoices_serve_as_the_next_snapshot(spark, tables, tmp_path):
    values = {"gst_percentage": 0, "amount": 2, "net_amount": 2}
    data = tables(
        invoices=[
            {"doc_name": "sale", "net_total": 1},
            {"doc_name": "draft", "docstatus": 0, "net_total": 1},
        ],
        invoice_lines=[
            line(name, 1, 2, **values) for name in ("sale", "draft", "lost")
        ],
    )
    invoices.recompute_retail_totals(spark, data, tmp_path / "first")
    first, second = (
        tmp_path / run / "recompute_retail_totals" for run in ("first", "second")
    )
    assert read_output(spark, first / "headers", "doc_name", "retail_grand_total") == [
        ("draft", None),
        ("sale", 15),
    ]
    rates = read_output(spark, first / "lines", "parent", "retail_net_rate")
    assert rates == [("draft", None), ("lost", None), ("sale", 15)]
    headers, lines = (
        spark.read.parquet(str(first / name)) for name in ("headers", "lines")
    )
    invoices.recompute_retail_totals(
        spark, Locations(invoices=headers, invoice_lines=lines), tmp_path / "second"
    )
    assert (
        read_output(spark, second / "headers"),
        read_output(spark, second / "lines"),
    ) == (rows(headers), rows(lines))
