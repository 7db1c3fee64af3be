from pathlib import Path
from types import SimpleNamespace

import pytest

from shelfledger import Locations, cli
from shelfledger.jobs import invoices
from shelfledger.session import materialize, release, get_shared_dir
from shelfledger.sources.files import csv_by_header, read_lines
from shelfledger.sources.inputs import InputReader
from shelfledger.sources.outputs import Run
from tests.support import assert_matches_sql, read_output, rows


def test_read_lines_preserves_order_across_splits_and_files(spread, tmp_path):
    lines_by_file = {
        name: [f"{name},{n}" if n % 50 else "" for n in range(2000)]
        for name in ("a", "b")
    }
    for name, lines in lines_by_file.items():
        (tmp_path / f"{name}.csv").write_text("\n".join(lines) + "\n")
    session = spread.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    expected = [
        (line_no, text)
        for lines in lines_by_file.values()
        for line_no, text in enumerate(lines, 1)
    ]
    actual = rows(read_lines(session, str(tmp_path)), "seq", "line_no", "line_text")
    assert actual == [(seq, *line) for seq, line in enumerate(expected, 1)]


def test_csv_columns_are_mapped_by_per_file_header(spark, tmp_path):
    (tmp_path / "1.csv").write_bytes("\ufeffid,name\r\n007, a \r\n\r\n".encode())
    (tmp_path / "2.csv").write_text('extra,"id"\nx,"0,8",ignored\nshort\n')
    records_df = csv_by_header(read_lines(spark, str(tmp_path)), ["id", "name"])
    assert rows(records_df, "seq", "id", "name") == [
        (2, "007", " a "),
        (5, "0,8", None),
        (6, None, None),
    ]


@pytest.mark.parametrize("file_format", ["json", "orc"])
def test_input_table_supports_other_file_formats(spark, small, tmp_path, file_format):
    path = tmp_path / f"lines.{file_format}"
    InputReader(spark, small).table("invoice_lines").write.save(str(path), file_format)
    assert_matches_sql(
        invoices.tax_summary(spark, Locations(small, invoice_lines=path)),
        "tax_summary",
        small,
    )


def test_input_table_accepts_dataframe(spark, small):
    query = (
        f"select * from parquet.`{small}/invoices.parquet` where docstatus = :status"
    )
    data = Locations(invoices=spark.sql(query, args={"status": 1}))
    assert_matches_sql(
        invoices.customer_statement(spark, data), "customer_statement", small
    )


def test_errors_name_unknown_and_missing_inputs(spark):
    with pytest.raises(ValueError, match="unknown inputs: invoice"):
        Locations(invoice="somewhere")
    with pytest.raises(ValueError, match="no location is given for invoices"):
        invoices.customer_statement(spark, Locations())


def test_publish_is_atomic_when_one_output_fails(spark, tmp_path):
    failing_df = spark.sql("select int(raise_error('made to fail'))")
    with pytest.raises(Exception, match="made to fail"):
        Run(spark, tmp_path, "job").publish(good=spark.range(3), bad=failing_df)
    assert not Run(spark, tmp_path, "job").published


def test_rerun_with_different_settings_is_rejected(spark, tmp_path):
    Run(spark, tmp_path, "job", floor=40).publish(numbers=spark.range(2))
    assert rows(Run(spark, tmp_path, "job", floor=40).read("numbers")) == [(0,), (1,)]
    with pytest.raises(FileExistsError, match="other settings"):
        Run(spark, tmp_path, "job", floor=50)


def test_only_first_concurrent_run_publishes(spark, tmp_path):
    first_run = Run(spark, tmp_path, "job")
    second_run = Run(spark, tmp_path, "job")
    first_run.publish(numbers=spark.range(1))
    with pytest.raises(FileExistsError):
        second_run.publish(numbers=spark.range(5))
    assert rows(first_run.read("numbers")) == [(0,)]


def test_materialize_writes_to_shared_dir(spark):
    assert all(
        get_shared_dir(spark).removeprefix("file:") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_release_deletes_only_scratch_tables(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/mine")
    dfs = [materialize(spark.range(3)), spark.read.parquet(f"{tmp_path}/mine")]
    files = [Path(df.inputFiles()[0].removeprefix("file://")) for df in dfs]
    release(*dfs)
    assert [file.exists() for file in files] == [False, True]


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///scratch/"}, sparkContext=context
    )
    assert get_shared_dir(configured_session) == "hdfs:///scratch"


def test_cli_passes_settings_and_inputs(spark, small, tmp_path, capsys):
    common_args = [
        "--input",
        f"invoices={small}/invoices.parquet",
        "--out",
        str(tmp_path),
    ]
    cli.main(["invoice_commit_batches", "--batch-size", "1000000", *common_args])
    assert read_output(
        spark, tmp_path / "invoice_commit_batches/result", "batch_no"
    ) == [(0,)]
    cli.main(
        [
            "correct_invoice_prices",
            "--data",
            small,
            "--window",
            "2020-01-01",
            "2020-01-02",
            *common_args,
        ]
    )
    assert read_output(spark, tmp_path / "correct_invoice_prices/report") == [
        (0, 0, 0, 0, 0)
    ]
    assert "correct_invoice_prices: 0 rows" in capsys.readouterr().out


def test_cli_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in cli.discover_jobs())


def test_readme_lists_every_job():
    readme = (Path(__file__).parent.parent / "README.md").read_text()
    assert [name for name in cli.discover_jobs() if f"| `{name}` |" not in readme] == []
