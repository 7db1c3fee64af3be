"""Parse the text logs of correction runs that processed documents sequentially."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, max_by, regexp_extract, rlike, when

from shelfledger.functions.numbers import NUMBER_PATTERN, number
from shelfledger.schemas import MONEY

# Log line patterns. The bracketed name changes within an entry, so entries are keyed by position only.
PROGRESS = r"(?s)^\[(.*?)\] ([0-9]{1,18})/([0-9]{1,18}) \| (.*)\z"
STARTED = r"^Started\z"
WRONG_ITEMS = r"^Wrong items ([0-9]{1,18})\z"
CN_CREATED = rf"^CN creation completed - \[(.*)\]: Grand Total = ({NUMBER_PATTERN})\z"
SI_CREATED = (
    rf"^Correct SI creation completed - \[(.*)\]: Grand Total = ({NUMBER_PATTERN})\z"
)
COMPLETED = r"^Completed in ([0-9]{1,8}):([0-9]{2}):([0-9]{2}(?:\.[0-9]+)?)"
EXCESS_FOOTER = r"(?s)^Total Excess Billed = (.*)\z"

# The footer total was summed in binary floating point, so allow an error of half the minor currency unit.
FOOTER_TOLERANCE = "0.005"


def parse_log_entries(lines: DataFrame) -> DataFrame:
    """Return one row per log and position. Missing messages yield null; repeated messages use the last occurrence."""
    capture_groups = [
        regexp_extract("line_text", PROGRESS, group) for group in (1, 2, 3, 4)
    ]
    progress = lines.filter(col("line_text").rlike(PROGRESS)).select(
        "file_path", "seq", *capture_groups
    )
    progress = progress.toDF(
        "file_path", "seq", "document", "doc_position", "planned", "message"
    )

    def extract_group(pattern: str, group: int) -> Column:
        return regexp_extract("message", pattern, group)

    def get_last_match(pattern: str, value: Column) -> Column:
        return max_by(value, when(rlike("message", lit(pattern)), expr("seq")))

    hours, minutes, seconds = (
        extract_group(COMPLETED, group).try_cast(MONEY) for group in (1, 2, 3)
    )
    return progress.groupBy(
        "file_path", expr("bigint(doc_position) as doc_position")
    ).agg(
        get_last_match(STARTED, col("document")).alias("document"),
        get_last_match(WRONG_ITEMS, extract_group(WRONG_ITEMS, 1))
        .cast("bigint")
        .alias("wrong_lines"),
        get_last_match(CN_CREATED, extract_group(CN_CREATED, 1)).alias("cn_name"),
        get_last_match(CN_CREATED, extract_group(CN_CREATED, 2))
        .try_cast(MONEY)
        .alias("cn_total"),
        get_last_match(SI_CREATED, extract_group(SI_CREATED, 1)).alias("si_name"),
        get_last_match(SI_CREATED, extract_group(SI_CREATED, 2))
        .try_cast(MONEY)
        .alias("si_total"),
        get_last_match(COMPLETED, (hours * 60 + minutes) * 60 + seconds)
        .cast("decimal(18,6)")
        .alias("seconds"),
        expr("max(bigint(planned)) as planned"),
    )


def _first_incomplete_position(entries: DataFrame) -> DataFrame:
    """Return each log's first incomplete position, which is either 1 or immediately follows a completed one."""
    candidate_positions = entries.selectExpr(
        "file_path",
        """inline(if(seconds is null, array((1L as position, false as done)), array(
               (1L as position, false as done),
               (doc_position as position, true as done),
               (doc_position + 1 as position, false as done))))""",
    )
    positions = candidate_positions.groupBy("file_path", "position").agg(
        expr("bool_or(done) as done")
    )
    return (
        positions.filter("not done")
        .groupBy("file_path")
        .agg(expr("min(position) as unfinished"))
    )


def find_restart_points(lines: DataFrame) -> DataFrame:
    """Return each log's restart position, count of partially posted corrections and footer reconciliation status."""
    entries = parse_log_entries(lines)
    runs = entries.groupBy("file_path").agg(
        expr("max(planned) as planned"),
        expr("count(seconds) as completed"),
        expr("count_if(cn_name is not null and si_name is null) as half_posted"),
        expr("-sum(coalesce(cn_total, 0) + coalesce(si_total, 0)) as excess"),
    )
    footers = (
        lines.withColumn(
            "stated",
            number(regexp_extract("line_text", EXCESS_FOOTER, 1), "decimal(26,14)"),
        )
        .filter("stated is not null")
        .groupBy("file_path")
        .agg(expr("max_by(stated, seq) as stated"))
    )
    return (
        runs.join(_first_incomplete_position(entries), "file_path")
        .join(footers, "file_path", "left")
        .selectExpr(
            "file_path",
            "planned",
            "completed",
            "if(unfinished <= planned, unfinished, null) as resume_at",
            "half_posted",
            f"""case when stated is null then 'missing'
                 when abs(stated - excess) <= {FOOTER_TOLERANCE} then 'agrees'
                 else 'differs' end as footer""",
        )
    )
