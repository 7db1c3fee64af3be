"""Pagination of documents of any length, for lists that may not fit in one row.

A document's lines are concatenated in order and bucketed into pages by starting byte offset divided by the page size.
Lines are never split, so a page is at most the page size plus its last line. Because a line's page depends only on a
running sum, a document can be paginated across any number of tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    count,
    expr,
    lit,
    octet_length,
    posexplode,
    row_number,
    size,
    split,
    struct,
    zeroifnull,
)

from shelfledger.functions.columns import as_list, first_matching_label
from shelfledger.operators.joins import Keys, listed, lookup, unlisted
from shelfledger.operators.nesting import collect_ordered_list
from shelfledger.operators.rejects import Split
from shelfledger.operators.sequencing import (
    batch_number,
    with_group_row_number,
    preceding,
)
from shelfledger.operators.unions import stacked
from shelfledger.session import materialize, release

# Documents with more lines than this are distributed across tasks. This does not affect the output.
TASK_LINES = 100_000

_PAGE_LINES = r"octet_length(body) - octet_length(replace(body, '\n'))"
_CHECKSUM = (
    "bit_xor(bigint(conv(left(sha2(concat(page_no, ':', body), 256), 15), 16, 10)))"
)


def paginate(
    parents: DataFrame,
    children: DataFrame,
    on: Keys,
    text: Column,
    order: Keys,
    page_bytes: int,
    task_lines: int = TASK_LINES,
) -> DataFrame:
    """Return each parent's pages with a 1-based `page_no`, `page_count`, `line_count`, `body_bytes` and `body`.

    `on` must be unique among parents, and `order` among a parent's children. A child's `text` must be non-null and
    contain no newline; one is appended. A parent without children gets one empty page, and orphan children are dropped.
    """
    on, slot = as_list(on), batch_number("coalesce(_offset, 0)", page_bytes)

    def build_lines(df: DataFrame, keys_df: DataFrame) -> DataFrame:
        columns = [
            struct(*as_list(order)).alias("_order"),
            concat(text, lit("\n")).alias("_text"),
        ]
        return (
            listed(df, keys_df, on)
            .select(*on, *columns)
            .withColumn("_bytes", octet_length("_text"))
        )

    large_documents = materialize(
        children.groupBy(*on).count().filter(col("count") > task_lines)
    )
    if large_documents.isEmpty():
        pages = _paginate_by_document(build_lines(children, parents), on, slot)
    else:
        # Filter out large documents first so that their lines do not skew the shuffle by document key.
        pages = _paginate_by_document(
            build_lines(unlisted(children, large_documents, on), parents), on, slot
        )
        pages = pages.unionByName(
            _paginate_distributed(
                build_lines(children, listed(large_documents, parents, on)), on, slot
            )
        )
    empty_pages = unlisted(parents, children, on).selectExpr(
        *on, "1L as page_no", "1L as page_count", "0 as line_count"
    )
    size_exprs = [
        "int(line_count) as line_count",
        "bigint(octet_length(body)) as body_bytes",
    ]
    return stacked(pages, empty_pages.withColumn("body", lit(""))).selectExpr(
        *on, "page_no", "page_count", *size_exprs, "body"
    )


def with_page_counts(
    parents: DataFrame, children: DataFrame, pages: DataFrame, on: Keys
) -> DataFrame:
    """Build document headers by adding `page_count`, `checksum` and the expected `line_count` to each parent.

    `line_count` is the number of children. The checksum is the XOR, over all pages, of the first 60 bits of the SHA-256
    of `<page_no>:<body>`. It is sensitive to page order but can be computed in any order across any number of tasks.
    """
    on = as_list(on)
    page_totals = pages.groupBy(*on).agg(
        expr("max(page_count) as page_count"), expr(f"{_CHECKSUM} as checksum")
    )
    headers = parents.join(page_totals, on, "left")
    line_counts = children.groupBy(*on).agg(count("*").alias("line_count"))
    return headers.join(line_counts, on, "left").withColumn(
        "line_count", zeroifnull("line_count")
    )


def find_incomplete_documents(
    headers: DataFrame, pages: DataFrame, on: Keys
) -> DataFrame:
    """Return the documents that cannot be reassembled from `pages`, with the first failed check as `problem`.

    Headers without a `checksum` are validated on counts and sizes only.
    """
    on = as_list(on)
    checksum_sql = (
        "checksum" if "checksum" in headers.columns else "bigint(null) as checksum"
    )
    page_stats = pages.groupBy(*on).agg(
        expr("count(*) as pages"),
        expr(
            "count(distinct if(page_no between 1 and page_count, page_no, null)) as numbers"
        ),
        expr("every(octet_length(body) <=> body_bytes) as intact"),
        expr(f"sum({_PAGE_LINES}) as lines"),
        expr(f"{_CHECKSUM} as found_checksum"),
    )
    failure_conditions = {
        "no_header": "line_count is null",
        "missing_page": "(numbers = page_count) is not true",
        "extra_page": "pages > numbers",
        "damaged_page": "not intact",
        "wrong_line_count": "lines != line_count",
        "wrong_checksum": "found_checksum != checksum",
    }
    joined = headers.select(*on, "page_count", "line_count", expr(checksum_sql)).join(
        page_stats, on, "full"
    )
    return joined.select(
        *on, first_matching_label(failure_conditions).alias("problem")
    ).filter("problem is not null")


def explode_page_lines(pages: DataFrame, on: Keys) -> DataFrame:
    """Explode pages into one row per line of `text`. Sorting by `page_no` and `slot` restores the line order."""
    split_body = split("body", "\n")
    lines = posexplode(F.slice(split_body, 1, size(split_body) - 1)).alias(
        "slot", "text"
    )
    return pages.select(*as_list(on), "page_no", lines)


def reassemble(headers: DataFrame, pages: DataFrame, on: Keys) -> Split:
    """Return the lines (1-based `line_no`, `text`) of complete documents, and reject the others with a `reason`.

    Pages may arrive in any order, and duplicate pages or headers count once. A document is accepted or rejected as a
    whole. Line numbers come from a running sum of per-page line counts, so no task has to hold an entire document.
    """
    on = as_list(on)
    pages = materialize(
        pages.select(*on, "page_no", "page_count", "body_bytes", "body").distinct()
    )
    rejected = materialize(
        find_incomplete_documents(headers, pages, on)
        .groupBy(*on)
        .agg(F.min("problem").alias("reason"))
    )
    line_counts = listed(
        pages.select(*on, "page_no", expr(f"{_PAGE_LINES} as _lines")),
        unlisted(headers, rejected, on),
        on,
    )
    page_offsets = preceding(
        materialize(line_counts), on, "page_no", _before=(F.sum, "_lines")
    )
    lines = explode_page_lines(
        pages.join(page_offsets, [*on, "page_no"]), [*on, "_before"]
    )
    return Split(
        lines.select(*on, expr("coalesce(_before, 0) + slot + 1 as line_no"), "text"),
        rejected,
    )


def _build_page_bodies(lines: DataFrame, on: list[str]) -> DataFrame:
    body = array_join(collect_ordered_list("_text", "_order"), "")
    return lines.groupBy(*on, "_slot").agg(
        count("*").alias("line_count"), body.alias("body")
    )


def _paginate_by_document(lines: DataFrame, on: list[str], slot: Column) -> DataFrame:
    """Paginate with a single shuffle by document key."""
    document_window = Window.partitionBy(*on)
    offset = F.sum("_bytes").over(
        document_window.orderBy("_order").rowsBetween(Window.unboundedPreceding, -1)
    )
    page_cols = {
        "page_no": row_number().over(document_window.orderBy("_slot")),
        "page_count": count("*").over(document_window),
    }
    return _build_page_bodies(
        lines.withColumn("_offset", offset).withColumn("_slot", slot), on
    ).withColumns(page_cols)


def _paginate_distributed(lines: DataFrame, on: list[str], slot: Column) -> DataFrame:
    """Paginate without shuffling a whole document to one task.

    Pages are renumbered because a line longer than a page leaves gaps in the slot numbers.
    """
    # Materialize first: sorting samples its input, which would compute each line's text twice.
    lines = materialize(lines)
    slotted_lines = preceding(
        lines, on, "_order", _offset=(F.sum, "_bytes")
    ).withColumn("_slot", slot)
    release(lines)
    slots = materialize(slotted_lines.select(*on, "_slot").distinct())
    page_numbers = with_group_row_number(slots, on, "_slot").selectExpr(
        *slots.columns, "position + 1 as page_no"
    )
    page_metadata = lookup(
        page_numbers, slots.groupBy(*on).agg(count("*").alias("page_count")), on
    )
    return _build_page_bodies(slotted_lines, on).join(page_metadata, slots.columns)
