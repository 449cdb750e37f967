"""Parsing rules shared by all CSV sources, regardless of size or origin.

Fields are comma-separated. A field that starts with a quote extends to the closing quote and may span lines, with
embedded quotes escaped by doubling. A quote anywhere else is a literal character. The line separator is detected from
the first line of each file: either CR, or LF with an optional preceding CR. Blank lines are skipped.

Spark's CSV reader assigns each file to a single task in multiline mode. This module instead reads files as lines of
text, which can be done in parallel, and then reassembles multiline records.
"""

from __future__ import annotations

import csv
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from reelworks.sources.folder import Folder

BYTE_ORDER_MARK = "\ufeff"

_OPEN_FIELD = r'"(?:[^"]++|"")*+'
_FIELD = rf'(?:{_OPEN_FIELD}"|(?!")[^,\n]*+)'
_ENDS_IN_OPEN_FIELD = rf"\A(?:{_FIELD},)*+{_OPEN_FIELD}\z"
# Matches a string that is exactly one record.
RECORD_PATTERN = rf"\A(?!\z){_FIELD}(?:,{_FIELD})*+\z"

# A quote that is still open after this many characters is treated as unterminated.
_MAX_RECORD_LENGTH = 50_000_000
_HEADER_BYTES = 1 << 16


@dataclass(frozen=True)
class CsvFile:
    """A CSV file, or a directory of part files read in name order."""

    location: str
    line_end: str
    first_record: tuple[str, ...]

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> CsvFile:
        """Read the first record and detect the line separator. Raises ``FileNotFoundError`` if the file is missing."""
        path = Folder(spark, location)
        if not path.exists():
            raise FileNotFoundError(f"there is no CSV file {location}")
        head = (
            path.first_bytes(_HEADER_BYTES)
            .decode(errors="replace")
            .lstrip(f"{BYTE_ORDER_MARK}\r\n")
        )
        record, line_sep = re.match(
            r'((?:(?<![^,])"(?:[^"]|"")*+"|[^\r\n])*+)(\r\n?|\n?)', head
        ).groups()
        return cls(
            path.location,
            "\r" if line_sep == "\r" else "\n",
            tuple(next(csv.reader([record]))),
        )


def split_fields(record: Column) -> Column:
    """Split a record into raw fields, keeping quotes. Returns null if a quoted field is not properly closed."""
    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD}),"), 1
    )
    return F.when(~record.contains('"'), F.split(record, ",")).when(
        record.rlike(RECORD_PATTERN), raw_fields
    )


def field_text_sql(field: str) -> str:
    """Build a SQL expression that unquotes a field from ``split_fields``. Empty fields become null."""
    unquoted_sql = f"""replace(substring({field}, 2, length({field}) - 2), '""', '"')"""
    return f"""if({field} IN ('', '""'), NULL, if(startswith({field}, '"'), {unquoted_sql}, {field}))"""


def read_records(spark: SparkSession, locations: list[str], line_sep: str) -> DataFrame:
    """Read records as ``source``, ``record_no`` and ``record_text``. The first two sort by path, then position.

    If a stray quote groups lines that do not form a valid record, each line is returned as a separate record.
    """
    lines_df = spark.read.text(locations, lineSep=line_sep).selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_path || '@' || lpad(_metadata.file_block_start, 15, '0') AS source",
        "_metadata.file_block_length < _metadata.file_size AS is_split",
        "monotonically_increasing_id() AS record_no",
        "value AS line",
        f"""contains(value, '"') AND value RLIKE r'{_ENDS_IN_OPEN_FIELD}' AS opens""",
    )
    (may_span_splits,) = lines_df.filter("opens").agg(F.some("is_split")).first()
    if may_span_splits is not None:
        annotated_df = _with_record_starts(lines_df, may_span_splits)
        single_line_df = annotated_df.filter("NOT continues AND NOT opens").select(
            "source", "record_no", "line"
        )
        lines_df = single_line_df.union(
            _assemble_records(annotated_df.filter("continues OR opens"), line_sep)
        )
    record_text_sql = (
        r"if(endswith(line, '\r'), left(line, length(line) - 1), line) AS record_text"
    )
    return lines_df.selectExpr("source", "record_no", record_text_sql).filter(
        "record_text <> ''"
    )


def _with_record_starts(lines_df: DataFrame, may_span_splits: bool) -> DataFrame:
    """Add ``continues`` (the line begins inside a quoted field) and ``start`` (the position where its record starts).

    Each line either resets the quote state (its end state does not depend on its start state), preserves it or
    toggles it. The state after any line therefore follows from the last reset and the number of toggles since. Each
    file split is summarized in the same way to derive the initial state of later splits.
    """
    split_window = Window.partitionBy("source").orderBy("record_no")
    stays_open = ~F.col("line").contains('"') | F.concat(F.lit('"'), "line").rlike(
        _ENDS_IN_OPEN_FIELD
    )
    lines_df = _with_quote_state(
        lines_df.withColumn("resets", stays_open == F.col("opens")), split_window
    )
    if may_span_splits:
        lines_df = lines_df.join(_compute_part_start_states(lines_df), "source")
    else:
        lines_df = lines_df.selectExpr("*", "false AS part_open", "NULL AS inherited")
    start_in_split = F.max(
        F.expr("if(continues, NULL, struct(source, record_no))")
    ).over(split_window)
    lines_df = lines_df.selectExpr(
        "*", "open <> (part_open AND NOT reset) AS continues"
    )
    return lines_df.withColumn("start", F.coalesce(start_in_split, "inherited"))


def _compute_part_start_states(lines_df: DataFrame) -> DataFrame:
    """For each split (``source``), compute whether it begins inside quotes and where the preceding record starts."""
    splits_df = lines_df.groupBy("file", "source").agg(
        F.expr("some(resets) AS resets"),
        F.expr("max_by(opens <> (open AND NOT resets), record_no) AS opens"),
        F.expr("max(record_no) FILTER (WHERE NOT open) AS last_start_if_closed"),
        F.expr("max(record_no) FILTER (WHERE open <> reset) AS last_start_if_open"),
    )
    file_window = Window.partitionBy("file").orderBy("source")
    splits_df = _with_quote_state(splits_df, file_window).withColumn(
        "last", F.expr("if(open, last_start_if_open, last_start_if_closed)")
    )
    last_start = F.expr("nvl2(last, struct(source, last AS record_no), NULL)")
    inherited_start = F.max(last_start).over(
        file_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return splits_df.select(
        "source", F.col("open").alias("part_open"), inherited_start.alias("inherited")
    )


def _with_quote_state(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Use ``resets`` and ``opens`` to flag whether preceding rows ``reset`` the quote state and leave a quote ``open``."""
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    flips_df = df.withColumn("flips", F.count_if("opens").over(preceding_window))
    flips_at_reset = F.max(F.when(F.col("resets"), F.col("flips"))).over(
        preceding_window
    )
    return flips_df.withColumn("at_reset", flips_at_reset).selectExpr(
        "*",
        "at_reset IS NOT NULL AS reset",
        "(flips - coalesce(at_reset, 0)) % 2 = 1 AS open",
    )


def _assemble_records(lines_df: DataFrame, line_sep: str) -> DataFrame:
    record_length = F.sum(F.length("line") + 1).over(Window.partitionBy("start"))
    overflow_key = F.when(record_length > _MAX_RECORD_LENGTH, F.col("record_no"))
    sorted_lines = F.sort_array(
        F.collect_list(F.struct("source", "record_no", "line"))
    ).alias("pieces")
    records_df = (
        lines_df.withColumn("apart", overflow_key)
        .groupBy("start", "apart")
        .agg(sorted_lines)
    )
    merged_record = F.col("pieces")[0].withField(
        "line", F.array_join("pieces.line", line_sep)
    )
    is_valid = F.regexp_replace(merged_record["line"], r"\r\z", "").rlike(
        RECORD_PATTERN
    )
    return records_df.select(
        F.inline(F.when(is_valid, F.array(merged_record)).otherwise(F.col("pieces")))
    )
