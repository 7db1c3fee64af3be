"""Record boundary detection for CSV files with multiline quoted fields and possibly malformed quoting.

A quoted field extends, across lines if necessary, to the next unescaped quote, which must end the field. If it does
not, or there is none, only the record's first line is marked `broken`, and parsing resumes on the next line.

How a line parses therefore depends on the lines around it, but no task reads a whole file. Each line is parsed
twice: once as the start of a record and once as if it began inside quotes. Ordered scans over just those two quote
states then determine which one applies, and only the lines of multiline records are ever grouped together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat, desc, expr, lit

from shelfledger.functions.text import csv_quote_state
from shelfledger.operators.nesting import collect_ordered_list
from shelfledger.operators.sequencing import preceding
from shelfledger.session import materialize, release


def merge_multiline_records(lines: DataFrame, max_record_lines: int = 0) -> DataFrame:
    """Return one row per record, with the `seq` and `line_no` of its first line and a `broken` flag.

    `seq` must be consecutive within each file.

    Two stray quotes far apart, as in `"5 inch` and `pipe 3"`, merge all lines between them into one well-formed record.
    To guard against this, set `max_record_lines` to the longest expected record: a quote that stays open for longer
    is also marked broken, and the following lines are parsed as separate records. A value of 0 means no limit.
    """
    if max_record_lines < 0:
        raise ValueError(f"a record cannot be limited to {max_record_lines} lines")
    text = col("line_text")
    state_as_start = csv_quote_state(text)
    state_as_continuation = csv_quote_state(concat(lit('"'), text))
    if lines.filter(state_as_start != "closed").isEmpty():
        return lines.withColumn("broken", lit(False))
    quote_states = lines.filter(text.contains('"')).select(
        "file_path",
        "seq",
        state_as_start.alias("fresh"),
        state_as_continuation.alias("inside"),
    )
    spans = _spans(materialize(quote_states), max_record_lines)
    span_lines = spans.selectExpr(
        "first_seq", "explode(sequence(first_seq, last_seq)) as seq"
    )
    multiline_records = (
        lines.join(span_lines, "seq")
        .groupBy("file_path", "first_seq")
        .agg(
            F.min("line_no").alias("line_no"),
            array_join(collect_ordered_list("line_text", "seq"), "\n").alias(
                "line_text"
            ),
        )
    )
    single_line_records = lines.join(span_lines, "seq", "left_anti").withColumn(
        "broken", state_as_start != "closed"
    )
    return single_line_records.unionByName(
        multiline_records.withColumnRenamed("first_seq", "seq").withColumn(
            "broken", lit(False)
        )
    )


def _spans(quote_states: DataFrame, max_record_lines: int) -> DataFrame:
    """Return the `first_seq` and `last_seq` of each multiline record."""
    # Backward pass: a field left open by a line stays open until the next line that closes it or is malformed.
    next_terminator = (F.min, "if(inside != 'open', struct(seq, inside), null)")
    with_terminator = preceding(
        quote_states, "file_path", desc("seq"), stop=next_terminator
    )
    release(quote_states)
    candidate_starts = with_terminator.filter(
        "fresh = 'open' and stop.inside = 'closed'"
    )
    if max_record_lines:
        candidate_starts = candidate_starts.filter(
            expr("stop.seq - seq") < max_record_lines
        )
    candidate_spans = materialize(
        candidate_starts.groupBy("file_path", expr("stop.seq as last_seq")).agg(
            expr("min(seq) as earliest"),
            expr("min(if(inside = 'open', seq, null)) as fallback"),
        )
    )
    if candidate_spans.isEmpty():
        return candidate_spans.selectExpr("earliest as first_seq", "last_seq").limit(0)

    # Forward pass: match each closing line to its earliest candidate start, unless that line closes the previous record.
    # Overlapping spans with no fallback start are alternately dropped and kept, counting from the last guaranteed span.
    overlaps_previous = "(reached <=> earliest)"
    indexed_spans = preceding(
        candidate_spans,
        "file_path",
        "last_seq",
        place=(F.sum, "1"),
        reached=(F.max, "last_seq"),
    )
    last_guaranteed_index = (
        F.max,
        f"if(fallback is not null or not {overlaps_previous}, coalesce(place, 0), null)",
    )
    first_seq = f"if({overlaps_previous} and (place - sure) % 2 = 1, fallback, earliest) as first_seq"
    resolved_spans = preceding(
        indexed_spans, "file_path", "last_seq", sure=last_guaranteed_index
    ).selectExpr(first_seq, "last_seq")
    release(candidate_spans)
    return materialize(resolved_spans.filter("first_seq is not null"))
