import csv
import io
import json
from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import (
    col,
    get,
    isnull,
    lit,
    parse_json,
    size,
    to_json,
    variant_get,
)
from pyspark.sql.types import IntegerType, StringType

from shelfledger.functions import clock, columns, geo, numbers, tagged, text
from shelfledger.schemas import ATTRIBUTE_TYPES, MONEY, QTY
from tests.support import frame


def evaluate_expression(spark, expression, values, dtype="string"):
    """Evaluate the expression with each value as column `x` and return the results in input order."""
    input_df = frame(spark, list(enumerate(values)), f"n int, x {dtype}")
    return [row[1] for row in sorted(input_df.select("n", expression).collect())]


def assert_expression_results(spark, expression, cases, dtype="string"):
    assert (
        dict(zip(cases, evaluate_expression(spark, expression, cases, dtype))) == cases
    )


def test_number_parsing_requires_full_match_and_rounds_half_away_from_zero(spark):
    valid = {
        " 12 ": 12,
        "007": 7,
        "-0.0005": Decimal("-0.001"),
        "999999999999": 999999999999,
    }
    invalid = [
        "12 pcs",
        "n/a",
        "1,200",
        "1e3",
        "+1",
        ".5",
        "5.",
        "1\n",
        "1234567890123",
        "",
        None,
    ]
    assert_expression_results(
        spark, numbers.number("x", QTY), valid | dict.fromkeys(invalid)
    )
    assert_expression_results(
        spark, numbers.parse_integer("x"), {"-3": -3, " 4": 4, "4.0": None}
    )


def test_leading_number_parsing_ignores_trailing_text(spark):
    assert_expression_results(
        spark,
        numbers.parse_leading_number("x", MONEY),
        {"12.7 pcs": Decimal("12.7"), " 1,200": 1, "5.": 5, "x1": None, "1" * 13: None},
    )
    assert_expression_results(
        spark,
        numbers.parse_leading_integer("x"),
        {"12.7 pcs": 12, "-2x": -2, "9" * 19: None},
    )


def test_format_plain_number_strips_only_trailing_fractional_zeros(spark):
    expected = ["10", "10.5", "100", "0", "-0.000001", "100.001"]
    assert (
        evaluate_expression(
            spark, numbers.format_plain_number("x"), map(Decimal, expected), MONEY
        )
        == expected
    )
    assert evaluate_expression(
        spark, numbers.format_plain_number("x"), [100, 0], "bigint"
    ) == ["100", "0"]


def test_differs_is_null_safe_and_nonblank_variant_treats_empty_string_as_null(spark):
    assert_expression_results(
        spark, columns.differs("x", lit(None)), {None: False, "": True, "a": True}
    )
    assert_expression_results(
        spark,
        columns.differs_nonblank("x", lit(None)),
        {None: False, "": False, " ": True},
    )


def test_deterministic_id_distinguishes_keys_with_same_concatenation(spark):
    keys = [["ab", "c"], ["a", "bc"], ["abc", None], [None, "abc"], ["ab", "c"]]
    ids = evaluate_expression(
        spark,
        columns.deterministic_id("kind", get("x", 0), get("x", 1)),
        keys,
        "array<string>",
    )
    assert len(set(ids)) == 4 and ids[0] == ids[-1]


@pytest.mark.parametrize("zone", ["Asia/Kolkata", "+05:30"])
def test_in_window_includes_start_and_excludes_end(spark, zone):
    cases = {
        datetime(2023, 3, 19, 18, 29, 59, 999999): False,
        datetime(2023, 3, 19, 18, 30): True,
        datetime(2023, 3, 21, 18, 29, 59, 999999): True,
        datetime(2023, 3, 21, 18, 30): False,
    }
    assert_expression_results(
        spark,
        clock.in_window("x", ("2023-03-20", "2023-03-22"), zone),
        cases,
        "timestamp_ntz",
    )


def test_week_start_is_monday_in_local_timezone(spark):
    cases = {
        datetime(2023, 3, 19, 18, 29): date(2023, 3, 13),
        datetime(2023, 3, 19, 18, 30): date(2023, 3, 20),
    }
    assert_expression_results(
        spark,
        clock.week_start(clock.local_date("x", "Asia/Kolkata")),
        cases,
        "timestamp_ntz",
    )


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.text(' ,"\\aé\t#', max_size=5), min_size=1, max_size=5),
        min_size=40,
        max_size=60,
    )
)
def test_split_csv_line_round_trips_csv_writer_output(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    lines = buffer.getvalue().splitlines()
    assert evaluate_expression(spark, text.split_csv_line("x"), lines) == records
    assert evaluate_expression(spark, text.count_csv_fields("x"), lines) == list(
        map(len, records)
    )


def test_split_csv_line_handles_very_long_quoted_field(spark):
    field = 'a "b", ' * 100_000
    assert evaluate_expression(
        spark, text.split_csv_line("x"), ['1,"' + field.replace('"', '""') + '",2']
    ) == [["1", field, "2"]]


def test_parse_json_object_handles_very_long_line(spark):
    elements = """repeat('{"name":"a product with a long name"},', 600000)"""
    df = spark.sql(f"""select concat('{{"data":[', {elements}, 'null]}}') as x""")
    assert (
        df.select(
            size(variant_get(text.parse_json_object("x"), "$.data", "array<string>"))
        ).first()[0]
        == 600_001
    )


def test_oversized_valid_json_raises_instead_of_returning_null(spark):
    df = spark.range(1).selectExpr(
        """concat('{"data":[', repeat('1e0,', 12000000 + id), '0]}') as x"""
    )
    with pytest.raises(Exception, match="too large to read"):
        df.select(isnull(text.parse_json_object("x"))).first()


def test_parse_json_elements_requires_valid_object(spark):
    # Synthetic, intentionally malformed inputs.
    malformed = [
        '{"data":[1]',
        '{"data":[1]} x',
        '{"data":[1],}',
        "{'data':[1]}",
        '{"data":[1]},{"mark":""}]',
    ]
    malformed += ["[{}]", None]
    valid = {
        '{"data":[1, {"a":"b"}], "mark":7}': '[1,{"a":"b"}]',
        '{"data":[null]}': "[null]",
    }
    without_array = dict.fromkeys(
        ["{}", '{"data":null}', '{"data":"x"}', '{"data":{"a":[1]}, "b":2}'], "[]"
    )
    assert_expression_results(
        spark,
        to_json(text.parse_json_elements("x", "data")),
        valid | without_array | dict.fromkeys(malformed),
    )


def test_get_json_value_does_not_coerce_types(spark):
    integer_cases = {
        "200": 200,
        "200.0": 200,
        "200.9": None,
        '"200"': None,
        "true": None,
        "[1]": None,
        "3000000000": None,
    }
    assert_expression_results(
        spark, text.get_json_value(parse_json("x"), "$", IntegerType()), integer_cases
    )
    assert_expression_results(
        spark,
        text.get_json_value(parse_json("x"), "$", StringType()),
        {'"7"': "7", "7": None, "{}": None},
    )


def test_parse_json_object_accepts_only_single_complete_object(spark):
    # Synthetic, intentionally malformed inputs.
    malformed = [
        '{"a":1',
        '{"a":1}}',
        '{"a":1} x',
        '{"a":1},{"a":2}',
        "{'a':1}",
        "[{}]",
        "null",
        "1",
        "",
        None,
    ]
    malformed += [
        '{"job":"x","status":200},"k":1',
        '{"job":"y","status":200}}] junk',
        '{"a":1},{"mark":""}]',
        '{"a":1}]',
    ]
    malformed += ['{"erpId":{"S":"a"}},"name":{"S":"n"}']
    cases = {
        ' {"a": 1} ': '{"a":1}',
        "{}": "{}",
        '{"a":1,"a":2}': '{"a":2}',
    } | dict.fromkeys(malformed)
    assert_expression_results(spark, to_json(text.parse_json_object("x")), cases)


@pytest.mark.parametrize(
    "left, right, equal",
    [
        (
            '{"a":{"x":"1","y":[1,2]},"b":"\\u0041"}',
            '{ "b": "A", "a": {"y": [1, 2], "x": "1"} }',
            True,
        ),
        ('{"a":["x","y"]}', '{"a":["y","x"]}', False),
        ('{"a":{"N":"10.5"}}', '{"a":{"N":"10.50"}}', False),
        ('{"a":10.5}', '{"a":10.50}', False),
        ('{"a":1}', '{"a":"1"}', False),
        ('{"a\\"1":"\\\\","b":2}', '{"b":2,"a\\"1":"\\\\"}', True),
        ('{"a":{"NULL":true}}', "{}", False),
    ],
)
def test_canonicalize_json_ignores_only_formatting_and_key_order(
    spark, left, right, equal
):
    canonical_left, canonical_right = evaluate_expression(
        spark, text.canonicalize_json("x"), [left, right]
    )
    assert (
        None not in (canonical_left, canonical_right)
        and (canonical_left == canonical_right) == equal
    )


def test_sparse_body_preserves_field_order_types_and_nulls(spark):
    df = spark.sql(
        "select 10.500000 as mrp, string(null) as brand, 'a\"é' as name, 1 as unlisted"
    )
    body = text.build_sparse_body(
        ["name", "mrp", "unlisted", "brand"], lit(["brand", "mrp", "name"])
    )
    assert (
        df.select(to_json(body)).first()[0]
        == '{"name":"a\\"é","mrp":10.5,"brand":null}'
    )


@pytest.mark.parametrize(
    "table, attribute, cases",
    [
        (
            "products",
            "name",
            {'{"S":"é"}': "é", '{"S":""}': "", '{"S":5}': None, '{"S":true}': None},
        ),
        (
            "products",
            "name",
            {
                '{"S":["x"]}': None,
                '{"N":"5"}': None,
                '{"NULL":true}': None,
                '"x"': None,
            },
        ),
        (
            "variants",
            "mrp",
            {'{"N":"10.50"}': Decimal("10.5"), '{"S":"10"}': None, '{"N":10}': None},
        ),
        ("variants", "maxQty", {'{"N":"12"}': 12, '{"N":"12.0"}': None}),
        ("products", "showInApp", {'{"BOOL":false}': False, '{"BOOL":"true"}': None}),
        (
            "products",
            "categories",
            {
                '{"L":[]}': [],
                '{"L":[{"S":"a"},{"N":"1"}]}': ["a", None],
                '{"S":"a"}': None,
            },
        ),
    ],
)
def test_get_tagged_value_requires_matching_tag_and_type(
    spark, table, attribute, cases
):
    assert_expression_results(
        spark,
        tagged.get_tagged_value(
            parse_json("x"), "$", ATTRIBUTE_TYPES[table][attribute]
        ),
        cases,
    )


def test_tag_serializes_to_export_format(spark):
    df = spark.sql(
        "select named_struct('value', 40L) as limit, array('a', null) as list"
    )
    limit = tagged.tag(col("limit"), ATTRIBUTE_TYPES["rules"]["maxLimit"])
    stores = tagged.tag(col("list"), ATTRIBUTE_TYPES["partners"]["stores"])
    serialized = df.select(to_json(limit), to_json(stores)).first()
    assert list(map(json.loads, serialized)) == [
        {"M": {"value": {"N": "40"}}},
        {"L": [{"S": "a"}, {"NULL": True}]},
    ]


def test_great_circle_distances(spark):
    coordinate_pairs = [
        (0.0, 0.0, 0.0, 1.0),
        (17.5, 78.2, 17.5, 78.2),
        (10.0, 20.0, -10.0, -160.0),
        (0.0, None, 0.0, 0.0),
    ]
    distance_km = geo.great_circle_km("x.a", "x.b", "x.c", "x.d")
    actual = evaluate_expression(
        spark,
        distance_km,
        coordinate_pairs,
        "struct<a double, b double, c double, d double>",
    )
    assert actual == [
        pytest.approx(111.195, abs=1e-3),
        0.0,
        pytest.approx(20015.087, abs=1e-3),
        None,
    ]
