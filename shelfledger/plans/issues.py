"""Tag product support issues with barcodes and build their update requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from shelfledger.functions.text import build_json_body, request, build_url_path
from shelfledger.operators.dedupe import keep_last
from shelfledger.operators.joins import flag_matching_keys, lookup
from shelfledger.operators.sequencing import batch_number, with_row_number


def tag_subjects(
    records: DataFrame,
    item_master: DataFrame,
    processed_issues: DataFrame,
    raised_by: str,
) -> DataFrame:
    """Return all issues, prefixing the subject with '[barcode] ' on unprocessed ones from the sender `raised_by`.

    Subjects that already have the prefix are left unchanged, so the operation is idempotent.
    """
    issues = keep_last(
        records.filter("name is not null").drop("file_path", "line_no"), "name"
    )
    barcodes = item_master.groupBy(expr("product_id_sp as product_id")).agg(
        expr("nullif(min_by(variant_of, item_code), '') as barcode")
    )
    needs_tag = expr("not finished and not startswith(coalesce(subject, ''), prefix)")
    return (
        lookup(
            flag_matching_keys(issues, processed_issues, "name", "finished"),
            barcodes,
            "product_id",
        )
        .withColumn("prefix", expr("concat('[', barcode, '] ')"))
        .withColumn(
            "tagged", coalesce((col("raised_by") == raised_by) & needs_tag, lit(False))
        )
        .withColumn(
            "subject",
            expr("if(tagged, concat(prefix, coalesce(subject, '')), subject)"),
        )
        .select(*issues.columns, "barcode", "tagged")
    )


def subject_update_requests(
    issues: DataFrame, raised_by: str, batch_size: int
) -> DataFrame:
    """Build an update request for each tagged issue.

    Batch numbers are assigned over all of the sender's issues, so they stay stable as issues are processed.
    """
    sender_issues = with_row_number(
        issues.filter(col("raised_by") == raised_by).select(
            "name", "subject", "tagged", "seq"
        ),
        "seq",
    )
    request_columns = request(
        "PUT",
        build_url_path("api", "resource", "Issue", col("name")),
        build_json_body(subject=col("subject")),
    )
    batch_no = batch_number("position", batch_size).alias("batch_no")
    return sender_issues.filter("tagged").select(
        "name", expr("position + 1 as issue_no"), batch_no, *request_columns
    )
