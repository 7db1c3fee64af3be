"""Tests for outbox requests (delivery note repricing, stock, limits and issues) and the query-driven worklist."""

import json

import pytest
from pyspark.errors import ParseException

from shelfledger.jobs import deliveries, orders
from tests.support import (
    crash_at_publishing,
    item,
    read_json_output,
    read_output,
    make_price_rows,
    rows,
)


def note(doc_name, *lines, **overrides):
    note_lines = [
        {"item_code": code, "qty": qty, "rate": rate, "retail_rate": 15}
        for code, qty, rate in lines
    ]
    return {
        "doc_name": doc_name,
        "recon_completed": [0],
        "note_lines": note_lines,
        **overrides,
    }


def test_repriced_note_is_reopened_saved_and_submitted(spark, tables, tmp_path):
    notes = [
        note("b", ("tea", 0.5, 1), ("tea", 2, 1), customer_name="shop"),
        note("a"),
        note("x", ("salt", 1, 1)),
    ]
    data = tables(
        delivery_notes=[*notes, note("z", creation="2023-03-20 07:00")],
        price_list=make_price_rows("tea", 10.01, 20),
    )
    with crash_at_publishing("delivery_repricing_requests"):
        deliveries.delivery_repricing_requests(spark, data, tmp_path)
    requests_df = deliveries.delivery_repricing_requests(spark, data, tmp_path)
    common_fields = '"container":null,"item_request":null,"rate":10.01,"retail_rate":20,"gst_percentage":null}'
    items_json = f'{{"item_code":"tea","qty":0.5,{common_fields},{{"item_code":"tea","qty":2,{common_fields}'
    assert rows(requests_df.filter("step = 2 and note_no > 1"), "note_no", "body") == [
        (2, '{"customer":null,"items":[],"grand_total":0,"retail_grand_total":0}'),
        (
            3,
            f'{{"customer":"shop","items":[{items_json}],"grand_total":25.03,"retail_grand_total":50}}',
        ),
    ]
    output_dir = tmp_path / "delivery_repricing_requests"
    doc_statuses = [
        (request["doc_name"], request["body"].get("docstatus"))
        for request in read_json_output(output_dir / "outbox")
    ]
    assert doc_statuses == [(name, status) for name in "zab" for status in (0, None, 1)]
    assert read_output(spark, output_dir / "quarantine", "doc_name") == [("x",)]


def test_rule_request_contains_full_rule_with_only_limit_changed(
    spark, tables, tmp_path
):
    attrs = r"""{"z": {"N": 10.50}, "🙂": {"L": [1e3, {"b": -0, "a": "1, é\/\n"}]}, "Ａ": null,
        "productLevel": {"N": "1"}, "maxLimit": {"x": {}, "M": {"value": {"S": "", "N": " 5"}, "unit": {"S": "kg"}}}}"""
    rules = [
        item("rules", "STORE#1", "P", maxLimit={"value": 99}),
        {**item("rules", "STORE#1", "P"), "attrs": attrs},
    ]
    rules += [
        item("rules", "STORE#2", "P", maxLimit={"value": limit}) for limit in (1, 40)
    ]
    rules += [
        item("rules", level, product, maxLimit={"value": 1})
        for level, product in ("AP", ("STORE#1", "Q"))
    ]
    data = tables(kv_export=[*rules, item("rules", "STORE#3", "P")])
    expected_body = (
        '{"locationLevel":{"S":"STORE#1"},"maxLimit":{"M":{"unit":{"S":"kg"},"value":{"N":"40"}},"x":{}},'
        '"productLevel":{"S":"P"},"z":{"N":10.50},"Ａ":null,"🙂":{"L":[1e3,{"a":"1, é/\\n","b":-0}]}}'
    )
    requests_df = orders.rule_limit_requests(
        spark, data, tmp_path, product_levels=["P", "P"]
    )
    assert rows(requests_df) == [("STORE#1", "P", 5, expected_body)]
    output_dir = tmp_path / "rule_limit_requests"
    assert [request["body"] for request in read_json_output(output_dir / "outbox")] == [
        json.loads(expected_body)
    ]
    expected_reasons = {
        "A": "not_a_store",
        "STORE#2": "high_enough",
        "STORE#3": "no_limit",
    }
    assert (
        dict(read_output(spark, output_dir / "skipped", "location_level", "reason"))
        == expected_reasons
    )


def test_worklist_classifies_selected_notes_by_applicable_fixes(
    spark, tables, tmp_path
):
    mispriced_line = ("tea", 1, 9)
    late_timestamp = "2023-03-21 09:33:12.433"
    notes = [
        note("both", mispriced_line, mispriced_line),
        note("open", ("tea", 1, 10)),
        note("late", mispriced_line, creation=late_timestamp),
    ]
    notes += [
        note("unpriced", mispriced_line, ("tea", None, 9)),
        note("old", mispriced_line, creation="2023-03-19 18:29:59"),
    ]
    invoice_rows = [
        ("1", "both", 0),
        ("2", "both", 0),
        ("3", "unpriced", 0),
        ("4", "late", 1),
    ]
    data = tables(
        delivery_notes=[*notes, note("closed", recon_completed=[1, None])],
        invoices=[
            dict(zip(("doc_name", "delivery_challan", "is_return"), row))
            for row in invoice_rows
        ],
        price_list=make_price_rows("tea", 10, 15),
    )
    assert rows(
        deliveries.price_fix_worklist(spark, data, tmp_path).drop(
            "customer_name", "creation"
        )
    ) == [
        ("both", 2, 0, 2, "both"),
        ("closed", 0, 0, 0, "none"),
        ("late", 1, 0, 0, "none"),
        ("open", 0, 0, 0, "repricing"),
        ("unpriced", 1, 1, 1, "invoice_correction"),
    ]
    assert read_output(
        spark, tmp_path / "price_fix_worklist/uncovered", "doc_name"
    ) == [("late",)]
    assert read_output(
        spark, tmp_path / "price_fix_worklist/covered_twice", "doc_name"
    ) == [("both",)]


def test_selection_parameters_are_safe_from_sql_injection(spark, tables):
    names = [
        "O'Brien",
        "x' or '1' = '1",
        "\\' or true --",
        '"; drop table bins; /*',
        "{0} :table ${spark.app.name}",
    ]
    data = tables(
        delivery_notes=[
            note(str(n), customer_name=name)
            for n, name in enumerate([*names, "OBrien", "x"])
        ]
    )
    parameters = {f"name{n}": name for n, name in enumerate(names)}
    selection = f"""with wanted as (select * from identifier(:table) where customer_name in (:{", :".join(parameters)}))
        select doc_name, explode(array('{{', '}}')) from wanted -- each note twice"""
    for query_params in (
        parameters,
        [f"{name}={value}" for name, value in parameters.items()],
    ):
        worklist_df = deliveries.price_fix_worklist(
            spark, data, selection=selection, parameters=query_params
        )
        assert [
            name for _, name in rows(worklist_df, "doc_name", "customer_name")
        ] == names
    for unsafe_kwargs in (
        {"selection": "drop table bins"},
        {"parameters": {"table": "delivery_notes where false"}},
    ):
        with pytest.raises(ParseException):
            deliveries.price_fix_worklist(spark, data, **unsafe_kwargs)
