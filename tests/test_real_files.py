"""Tests for reading control files with multiline records and JSON documents of any size."""

import csv
import gzip
import json
import re
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, struct, to_json

from shelfledger import Locations
from shelfledger.jobs import catalog_loads, uploads
from shelfledger.session import apply_default_settings
from shelfledger.sources import documents
from shelfledger.sources.files import read_csv_lines
from shelfledger.sources.inputs import InputReader
from shelfledger.sources.landing import land_files
from tests.plain_readers import reference_csv_records, reference_array_elements
from tests.support import crash_at_publishing, make_file_lines, read_output, rows


@pytest.fixture
def splitting(spread):
    """Return a session that reads even small files in many input splits and many Arrow batches."""
    session = apply_default_settings(spread.newSession())
    session.conf.set("spark.sql.files.maxPartitionBytes", "150")
    session.conf.set("spark.sql.files.maxPartitionNum", "12")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def write_files(directory, contents):
    for name, text in contents.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(text.encode())
    return str(directory)


def test_quoted_newlines_are_preserved_across_splits_and_landing(spread, tmp_path):
    rng = Random(0)
    path = tmp_path / "inbox/issues/a.csv"
    cells = (
        "".join(rng.choices('a,"\n\r\\ é', k=rng.randint(1, 6))) for _ in range(1600)
    )
    records = list(zip(cells, cells, cells, cells))
    path.parent.mkdir(parents=True)
    with path.open("w", newline="") as file:
        csv.writer(file).writerows([("two\nlines", "b", "c", "d"), *records])
        file.write('a 5" pipe,opens,no,quote\nthe,next,record,stays\n')
    records += [
        ('a 5" pipe', "opens", "no", "quote"),
        ("the", "next", "record", "stays"),
    ]
    session = spread.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    landed = land_files(session, tmp_path / "inbox", tmp_path)
    for data in (Locations(issues_files=path), Locations(input_files=landed)):
        actual = rows(
            InputReader(session, data).records("issues").drop("file_path", "line_no")
        )
        assert [record[1:] for record in actual] == records


def test_imports_indented_json_and_multiline_csv_fields(spark, tmp_path):
    document = json.dumps(
        {"data": [{"erpId": "a", "name": "", "categories": ["x"]}, None]}, indent=2
    )
    # The second document is deliberately truncated.
    files = {
        "products/1.json": f"\ufeff{document}",
        "products/2.json": document[:-2],
        "products/3.json": "{}",
    }
    for name, text in {
        **files,
        "issues/1.csv": 'header\r\ni1,,p,"one\ntwo"\r\n\r\n,me\r\n',
    }.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(text.encode())
    input_dirs = {name: tmp_path / name for name in ("issues", "products")}
    assert rows(
        catalog_loads.import_multiline_files(
            spark, Locations(), tmp_path, **input_dirs
        ).drop("file_path")
    ) == [
        ("issues", 1, "i1", "one\ntwo"),
        ("issues", 2, None, None),
        ("new_products", 1, "a", ""),
        ("new_products", 2, None, None),
    ]
    output_dir = tmp_path / "import_multiline_files"
    assert read_output(spark, output_dir / "products", "categories") == [
        (None,),
        (["x"],),
    ]
    assert read_output(spark, output_dir / "quarantine", "line_text", "reason") == [
        (document[:-2], "unreadable")
    ]
    loaded_df = catalog_loads.first_load_products(
        spark, Locations(new_products_files=input_dirs["products"])
    )
    assert rows(loaded_df, "erp_id") == [("a",)]


def test_loads_all_products_from_150_mb_document(spark, tmp_path):
    products = [
        {"erpId": str(i), "name": "tea", "note": "n" * 3000} for i in range(50_000)
    ]
    (tmp_path / "range.json").write_text(json.dumps({"data": products}))
    assert (tmp_path / "range.json").stat().st_size > 150_000_000
    assert catalog_loads.first_load_products(
        spark, Locations(new_products_files=tmp_path)
    ).count() == len(products)


def test_unclosed_quote_quarantines_only_its_line(spark, tmp_path):
    lines = [
        "name,by,product,subject",
        'i0,me,p,"5 inch',
        *(f"i{n},me,p,text" for n in range(1, 1000)),
    ]
    write_files(tmp_path, {"issues/a.csv": "\n".join(lines), "products/a.json": "{}"})
    input_dirs = {name: tmp_path / name for name in ("issues", "products")}
    assert (
        catalog_loads.import_multiline_files(
            spark, Locations(), tmp_path, **input_dirs
        ).count()
        == 999
    )
    quarantined = read_output(
        spark,
        tmp_path / "import_multiline_files/quarantine",
        "line_no",
        "line_text",
        "reason",
    )
    assert quarantined == [(2, lines[1], "broken_quoting")]


def test_max_record_lines_prevents_pairing_distant_unmatched_quotes(spark, tmp_path):
    lines = [
        "name,subject",
        'i0,"5 inch',
        *(f"i{n},text" for n in range(1, 999)),
        'i999,pipe 3"',
        'last,"one\ntwo"',
    ]
    inbox = write_files(tmp_path / "inbox", {"issues/a.csv": "\n".join(lines)})
    landed_df = uploads.land_inbox_files(
        spark, Locations(), tmp_path, inbox=inbox, max_record_lines=2
    )
    expected = [
        (record_no, text, record_no == 2) for record_no, text in enumerate(lines, 1)
    ]
    assert rows(landed_df, "record_no", "record_text", "broken") == expected


@pytest.mark.parametrize("max_lines", [0, 1, 3])
def test_csv_reader_matches_sequential_parser_on_random_quoting(
    splitting, tmp_path, max_lines
):
    # Synthetic files, deliberately malformed.
    rng = Random(1)
    alphabets = [
        ['"', ",", "\n", "a"],
        ['"\n', ',"', '",', "\n", "a", '""', "\r\n"],
        ['"\n', '"\n', "a\n", 'b,"\n'],
    ]
    contents = {
        f"{n}.csv": "".join(rng.choices(alphabets[n % 3], k=rng.choice([3, 30, 700])))
        for n in range(90)
    }
    contents |= {
        "chain.csv": '"\n' * 301,
        "long.csv": 'a,"' + "line\n" * 500 + '"\nb,"never\nclosed',
    }
    valid_df, malformed_df = read_csv_lines(
        splitting, write_files(tmp_path, contents), max_lines
    )
    columns = ["substring_index(file_path, '/', -1)", "line_no", "line_text"]
    expected = [
        (name, *record)
        for name, text in contents.items()
        for record in reference_csv_records(text, max_lines)
    ]
    assert sorted(
        rows(valid_df, *columns, "false") + rows(malformed_df, *columns, "true")
    ) == sorted(expected)


def random_json_value(rng, depth):
    if depth and rng.random() < 0.6:
        values = [random_json_value(rng, depth - 1) for _ in range(rng.randint(0, 4))]
        return rng.choice([values, dict(zip(["data", "a,", '"', "]"], values))])
    text = "".join(rng.choices('a,"\\[]{}: \né🙂', k=rng.choice([0, 3, 90])))
    return rng.choice([text, text, None, True, -1.5e300, 7])


def test_multi_block_json_validation_and_splitting_match_strict_parser(
    splitting, tmp_path
):
    # All of these documents are synthetic, and half are deliberately corrupted.
    rng, contents = Random(2), {}
    for n in range(160):
        members = [
            ("data", [random_json_value(rng, 3) for _ in range(rng.randint(0, 6))]),
            ("z", random_json_value(rng, 2)),
        ]
        members = dict(rng.sample([*members, ("meta", random_json_value(rng, 2))], 3))
        text = json.dumps(
            members, indent=rng.choice([None, 0, 2]), ensure_ascii=n % 3 == 0
        )
        offset = rng.choice(
            [match.start() for match in re.finditer(r'[][{},:"]', text)]
        )
        corrupted = (
            text[:offset]
            + rng.choice(["", *'[]{},:"\\1'])
            + text[offset + rng.randint(0, 1) :]
        )
        contents[f"{n}.json"] = corrupted if n % 2 else text
    edge_cases = [
        *(
            '{"data":[1]},',
            '﻿{"data":[1]},',
            '﻿ {"data":[ ]}\n',
            '{"data":[1,]}',
            '{"data":[,1]}',
            ",",
            "\n",
        ),
        *(
            '{"data":[1],"data":null}',
            '{"data":7,"d\\u0061ta":[2]}',
            '{"data":[1],"data":[2,3]}',
            "[[1]]",
            "{}{}",
        ),
        *(
            '{"data":[1}}',
            '{"data":[1,"a":2,3]}',
            '{"x":{"a":1,2,"b":3},"data":[]}',
            '{"data":{"a":[1]}}',
            "{'a':1}",
        ),
        *(
            '{"data":[1] [2]}',
            '{"data":[1]5}',
            '{"data":["a\tb"]}',
            '{"data":[NaN]}',
            '{"data":[1]} x',
            "7",
            "{,}",
        ),
    ]
    contents |= {f"special{n}.json": text for n, text in enumerate(edge_cases)}
    chunks_df = documents.scan_json_chunks(splitting, write_files(tmp_path, contents))
    validation_df, elements_df = documents.extract_array_elements(
        chunks_df, "data", several=False, block_bytes=40
    )

    file_name_expr = "substring_index(file_path, '/', -1)"
    actual = {
        file: [] if has_array else None
        for file, has_array in rows(validation_df, file_name_expr, "has_array")
    }
    for file, _, element in rows(elements_df, file_name_expr, "place", "element"):
        actual[file].append(json.loads(element))
    assert actual == {
        file: reference_array_elements(text) for file, text in contents.items()
    }
    assert 60 < sum(array is None for array in actual.values()) < 110


def test_malformed_document_does_not_affect_later_documents_in_file(
    splitting, tmp_path
):
    payloads = [
        {"data": [{"erpId": f"{n}.{m}", "name": "a,\n{b"} for m in range(n % 7)]}
        for n in range(40)
    ]
    compact, indented = (
        [json.dumps(document, indent=indent) for document in payloads]
        for indent in (None, 2)
    )
    # One document in each file is deliberately truncated inside a string.
    compact[5], indented[5] = (
        text[: text.rindex("b")] for text in (compact[5], indented[5])
    )
    input_dir = write_files(
        tmp_path, {"a.json": "\n".join(indented), "b.jsonl": "\n".join(compact) + "\n"}
    )
    products_df, malformed_df = InputReader(
        splitting, Locations(new_products_files=input_dir)
    ).new_products()
    expected_keys = [
        product["erpId"]
        for document in payloads[:5] + payloads[6:]
        for product in document["data"]
    ]
    assert [
        key for _, _, key in rows(products_df, "seq", "place", "erpId")
    ] == expected_keys * 2
    assert rows(malformed_df, "seq", "line_no") == [(6, 6), (46, 6)]


def test_large_document_is_read_in_parallel_with_bounded_row_size(
    spark, tmp_path, monkeypatch
):
    text = json.dumps({"data": [{"n": n, "s": "x" * 80} for n in range(60_000)]})
    # Drop a closing brace from the copy so the rest of the document appears nested in its first element.
    input_dir = write_files(
        tmp_path, {"a.json": text, "b.json": text.replace("}", "", 1)}
    )
    session = apply_default_settings(spark.newSession())
    stats = []
    original_materialize = documents.materialize

    def materialize_with_stats(df):
        materialized_df = original_materialize(df)
        stats.append(
            (
                len(materialized_df.inputFiles()),
                materialized_df.agg(F.max(length(to_json(struct("*"))))).first()[0],
            )
        )
        return materialized_df

    monkeypatch.setattr(documents, "materialize", materialize_with_stats)
    session.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    validation_df, elements_df = documents.extract_array_elements(
        documents.scan_json_chunks(session, input_dir), "data", several=False
    )
    assert [valid for _, valid in rows(validation_df, "file_path", "valid")] == [
        True,
        False,
    ]
    assert [
        json.loads(text)["n"] for _, text in rows(elements_df, "place", "element")
    ] == list(range(60_000))
    assert (
        stats[0][0] >= 6
        and max(max_row_size for _, max_row_size in stats) < 2 * documents.BLOCK_BYTES
    )


def test_inbox_files_are_landed_exactly_once_for_downstream_jobs(spark, tmp_path):
    products = json.dumps(
        {"data": [{"erpId": "a", "name": "green  tea"}, {"erpId": "b", "price": 1.0}]},
        indent=1,
    )
    initial_files = {
        "issues/a.csv": 'name\r\n"two\nlines"\r\n\r\n"5 inch\r\nlast',
        "new_products/2023/a.json": products.replace("1.0", "1.00e0"),
        "new_products/b.json": products[:-3],
        "new_products/c.json": '{"data": []}',
        "run_log/a.log": 'an "open quote\n\n"\n',
    }
    inbox = write_files(tmp_path / "inbox", initial_files)
    with crash_at_publishing("00000000"):
        uploads.land_inbox_files(spark, tmp_path, tmp_path)
    uploads.land_inbox_files(spark, tmp_path, tmp_path)
    (tmp_path / "inbox/new_products/0.json.gz").write_bytes(gzip.compress(b"{}"))
    landed_df = uploads.land_inbox_files(spark, Locations(), tmp_path, inbox=inbox)

    file_name_expr = "substring_index(file_path, '/', -1)"
    assert rows(landed_df, file_name_expr, "record_no", "record_text", "broken") == [
        ("0.json.gz", 1, None, True),
        ("a.csv", 1, "name", False),
        ("a.csv", 2, '"two\nlines"', False),
        ("a.csv", 3, '"5 inch', True),
        ("a.csv", 4, "last", False),
        ("a.json", 1, '{"erpId":"a","name":"green  tea"}', False),
        ("a.json", 2, '{"erpId":"b","price":1.00e0}', False),
        ("a.log", 1, 'an "open quote', False),
        ("a.log", 2, '"', False),
        ("b.json", 1, None, True),
    ]
    output_glob = tmp_path / "land_files/0*"
    reasons = [
        ("0.json.gz", 1, "no_records"),
        ("a.csv", 5, "broken_quoting"),
        ("b.json", 1, "unreadable"),
    ]
    assert (
        read_output(
            spark, output_glob / "quarantine", file_name_expr, "line_no", "reason"
        )
        == reasons
    )
    assert read_output(
        spark,
        output_glob / "files",
        file_name_expr,
        "records_read",
        "records_landed",
        "records_quarantined",
    ) == [
        *(("0.json.gz", 1, 0, 1), ("a.csv", 4, 3, 1), ("a.json", 2, 2, 0)),
        *(("a.log", 2, 2, 0), ("b.json", 1, 0, 1), ("c.json", 0, 0, 0)),
    ]
    loaded_df = catalog_loads.first_load_products(
        spark, Locations(input_files=output_glob / "input_files")
    )
    assert rows(loaded_df, "erp_id", "name") == [("a", "green  tea"), ("b", None)]


@pytest.mark.parametrize("size", [100, 2_000_000])
def test_malformed_json_is_quarantined_at_any_size(spark, tables, tmp_path, size):
    # Synthetic lines, deliberately malformed with single quotes or an unescaped tab.
    malformed = [
        "{'body':'" + "x" * size + "'}",
        '{"data":["' + "x" * size + '\t"]}',
        '{"data":["' + "x" * size + "\t]}",
    ]
    data = tables(
        input_files=make_file_lines("responses", *malformed, {"job": "j"})
        + make_file_lines("new_products", *malformed)
    )
    assert rows(uploads.request_outcome_report(spark, data, tmp_path), "job") == [
        ("j",)
    ]
    assert catalog_loads.first_load_products(spark, data, tmp_path).isEmpty()
    for job in ("request_outcome_report", "first_load_products"):
        assert (
            read_output(spark, tmp_path / job / "quarantine", "reason")
            == [("unreadable",)] * 3
        )
