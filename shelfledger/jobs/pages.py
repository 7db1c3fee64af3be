"""Paginated JSON Lines exports for documents that may be too large for a single row.

Each export publishes `pages`, and `headers` with every document's page count, line count and checksum. Both are read back
and validated for completeness before they become visible. `operators.paging.reassemble` converts pages back to lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, lit
from pyspark.sql.types import StructType

from shelfledger import defaults
from shelfledger.functions.text import to_json_with_nulls, to_plain_number_struct
from shelfledger.jobs.corrections import find_mispriced_lines
from shelfledger.operators import paging
from shelfledger.operators.joins import Keys, unlisted
from shelfledger.operators.unions import stacked
from shelfledger.plans import corrections, lists
from shelfledger.schemas import TABLE_SCHEMAS
from shelfledger.session import run_concurrently, apply_default_settings, materialize
from shelfledger.sources.inputs import DataLocation, InputReader, Locations
from shelfledger.sources.outputs import OutputPath, Run

PAGE_BYTES = 4096

LIST_NAMES = ("sku_barcodes", "correction_items", "user_stores", "partner_stores")

_LINE_FIELDS = ("line_id", "idx", "item_code", "qty", "rate", "retail_rate")


def _write_pages(
    run: Run,
    parents: DataFrame,
    children: DataFrame,
    on: Keys,
    line_text: Column,
    order_by: Keys,
    *size_limits: int,
) -> None:
    pages = run.save(
        "pages",
        paging.paginate(parents, children, on, line_text, order_by, *size_limits),
    )
    headers = run.save("headers", paging.with_page_counts(parents, children, pages, on))
    if incomplete_doc := paging.find_incomplete_documents(headers, pages, on).first():
        raise ValueError(f"the written pages are incomplete: {incomplete_doc.asDict()}")


def export_invoice_pages(
    spark: SparkSession,
    data: DataLocation,
    out: OutputPath = None,
    *,
    page_bytes: int = PAGE_BYTES,
    task_lines: int = paging.TASK_LINES,
) -> DataFrame:
    """Export invoices of any length as numbered pages of about `page_bytes`; return the written pages.

    An invoice with more than `task_lines` lines is split across tasks. Lines without a header go to `quarantine`.
    """
    inputs = InputReader(spark, data)
    run = Run(spark, out, "export_invoice_pages", inputs=inputs, page_bytes=page_bytes)
    if not run.published:
        headers = inputs.table("invoices")
        lines = inputs.table("invoice_lines").withColumnRenamed("parent", "doc_name")
        line_json = to_json_with_nulls(to_plain_number_struct(*_LINE_FIELDS))
        _write_pages(
            run,
            headers,
            lines,
            "doc_name",
            line_json,
            ["idx", "line_id"],
            page_bytes,
            task_lines,
        )
        run.publish(
            quarantine=unlisted(lines, headers, "doc_name").withColumn(
                "reason", lit("no_header")
            )
        )
    return run.read("pages")


def import_invoice_pages(
    spark: SparkSession,
    data: DataLocation,
    out: OutputPath = None,
    *,
    export: str | None = None,
) -> DataFrame:
    """Parse exported pages back into typed invoice lines, numbered within each invoice; return these `lines`.

    `export` is the output of `export_invoice_pages` or a copy of it, by default the directory of that name in `data`.
    An invoice with missing, swapped or modified pages produces no lines and is reported in `quarantine`.
    """
    export = export or f"{Locations.of(data).root}/export_invoice_pages"
    run = Run(apply_default_settings(spark), out, "import_invoice_pages", export=export)
    if not run.published:
        headers, pages = (
            spark.read.parquet(f"{export}/{name}") for name in ("headers", "pages")
        )
        lines, incomplete_docs = paging.reassemble(headers, pages, "doc_name")
        schema = StructType.fromDDL(TABLE_SCHEMAS["invoice_lines"])
        parsed_line = from_json(
            "text",
            StructType([schema[name] for name in _LINE_FIELDS]),
            {"mode": "FAILFAST"},
        )
        run.publish(
            lines=lines.withColumn("line", parsed_line).select(
                "doc_name", "line_no", "line.*"
            ),
            quarantine=incomplete_docs,
        )
    return run.read("lines")


def export_list_pages(
    spark: SparkSession,
    data: DataLocation,
    out: OutputPath = None,
    *,
    names: Sequence[str] = LIST_NAMES,
    page_bytes: int = PAGE_BYTES,
    task_lines: int = paging.TASK_LINES,
    window: Sequence[str] = defaults.AUDIT_WINDOW,
    zone: str = defaults.LOCAL_TIMEZONE,
    warehouse: str = defaults.HUB_WAREHOUSE,
    sku_batch_size: int = defaults.SKU_BATCH_SIZE,
    dial_code: str = defaults.DIAL_CODE,
    role: str = defaults.FIELD_ROLE,
) -> DataFrame:
    """Export the nested lists of other jobs as pages, for cases where a list may be too large for a single row.

    `names` selects from the barcodes of `product_sku_feed` and `sku_upload_batches`, the request items of
    `correction_document_lines`, and the stores of `create_store_users` and `reassign_partner_stores`. The other
    settings match those of these jobs. Each header holds the nested row's remaining fields as JSON.
    """
    inputs = InputReader(spark, data)
    loaders = {
        "sku_barcodes": lambda: lists.sku_barcodes(
            inputs.items("products"), inputs.items("variants"), sku_batch_size
        ),
        "correction_items": lambda: lists.correction_items(
            corrections.correction_lines(find_mispriced_lines(inputs, window, zone)),
            warehouse,
        ),
        "user_stores": lambda: lists.user_stores(
            inputs.records("user_stores"), dial_code, role
        ),
        "partner_stores": lambda: lists.partner_stores(
            inputs.items("stores"), inputs.records("staff")
        ),
    }
    if not names or set(names) - loaders.keys():
        raise ValueError(f"choose one or more of {LIST_NAMES}, not {names}")
    settings = [
        names,
        page_bytes,
        window,
        zone,
        warehouse,
        sku_batch_size,
        dial_code,
        role,
    ]
    run = Run(spark, out, "export_list_pages", inputs=inputs, settings=settings)
    if not run.published:

        def load_with_list_name(name: str) -> list[DataFrame]:
            return [df.withColumn("list_name", lit(name)) for df in loaders[name]()]

        parent_and_child_dfs = zip(
            *run_concurrently(spark, load_with_list_name, dict.fromkeys(names))
        )
        parents, children = run_concurrently(
            spark, lambda dfs: materialize(stacked(*dfs)), parent_and_child_dfs
        )
        _write_pages(
            run,
            parents,
            children,
            ["list_name", "owner"],
            col("text"),
            "rank",
            page_bytes,
            task_lines,
        )
        run.publish()
    return run.read("pages")
