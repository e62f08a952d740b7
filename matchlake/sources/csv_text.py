"""Per-match CSV exports read as text lines.

A line is split into RFC 4180 fields by one regular expression: each field is
either a quoted run (quotes inside doubled) or a run without commas and
quotes, and fields are separated by commas. Quoted fields are then unquoted
and their doubled quotes undone. No white space is trimmed and an empty field
is ''. The split is a built-in expression, so it runs inside the JVM.

A file's header (line 1) is joined to its data lines on file name. Headers
are one narrow row per file; adaptive execution broadcasts them when small
and falls back to a shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.schemas import BASIC_LAYOUT, FULL_LAYOUT, REPORTED_LAYOUT, SEASON_WIDTH, TEXT_WIDTH
from matchlake.session import held_by_all

# One field, starting at the line start or right after a comma: a quoted run
# (doubled quotes inside; an unterminated one runs to the line end) or a run
# free of commas. Possessive repeats keep no way back, so that a long field
# needs no deep stack.
_FIELD = r'(?<=^|,)("[^"]*+(?:""[^"]*+)*+"?|[^,]*)'


# One record of a CSV text: fields separated by commas, each a quoted run
# (doubled quotes inside; line breaks allowed; an unterminated one runs to
# the end of the text) or a run free of commas, quotes and line breaks.
# Records end at a line break outside quotes.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+(?:"|\z)'
_RECORD = (rf'((?:{_QUOTED}|[^,"\r\n]*)(?:,(?:{_QUOTED}|[^,"\r\n]*))*)'
           r'(?:\r?\n|\z)')


def split_records(text) -> Column:
    """The records of a whole CSV text in order, without their line endings;
    a line break inside a quoted field stays in its record, a blank line is
    an empty record, and a final line break does not start one."""
    c = F.col(text) if isinstance(text, str) else text
    found = F.regexp_extract_all(c, F.lit(_RECORD), 1)
    # The pattern also matches the empty text at the very end: drop it.
    return F.slice(found, 1, F.size(found) - 1)


def split_fields(line) -> Column:
    """RFC 4180 fields of one line, unquoted."""
    c = F.col(line) if isinstance(line, str) else line
    raw = F.regexp_extract_all(c, F.lit(_FIELD), 1)

    def unquote(f):
        opened = F.substring(f, F.lit(2), F.length(f))
        closed = F.when(opened.endswith('"'), F.substring(opened, F.lit(1), F.length(opened) - 1)) \
            .otherwise(opened)
        return F.when(f.startswith('"'), F.replace(closed, F.lit('""'), F.lit('"'))).otherwise(f)

    return F.transform(raw, unquote)


def _layout_name(header: Column) -> Column:
    return (F.when(header == F.array(*[F.lit(c) for c in FULL_LAYOUT]), F.lit("full"))
            .when(header == F.array(*[F.lit(c) for c in REPORTED_LAYOUT]), F.lit("reported"))
            .when(header == F.array(*[F.lit(c) for c in BASIC_LAYOUT]), F.lit("basic"))
            .otherwise(F.lit("other")))


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Data lines (line_no > 1) with their fields and their file's header.

    Columns: file_name, line_no, line, fields, header, layout.
    """
    headers = (lines.where(F.col("line_no") == 1)
               .select("file_name", split_fields("line").alias("header"))
               .withColumn("layout", _layout_name(F.col("header"))))
    data = (lines.where(F.col("line_no") > 1)
            .select("file_name", "line_no", "line", split_fields("line").alias("fields")))
    return data.join(headers, "file_name", "left")


def _too_long(fields: Column) -> Column:
    """Season longer than 10 characters or any other field longer than 255."""
    season_at = FULL_LAYOUT.index("season")
    widths = F.transform(fields, lambda f, i: F.length(f) > F.when(
        i == season_at, F.lit(SEASON_WIDTH)).otherwise(F.lit(TEXT_WIDTH)))
    return F.array_contains(widths, True)


def _reason() -> Column:
    """The reload's verdict on a line's ``fields`` under its file's ``layout``:
    NULL when accepted, else 'layout', 'width' or 'too_long' (the first that
    applies)."""
    return (F.when(F.coalesce(F.col("layout"), F.lit("other")) != "full", F.lit("layout"))
            .when(F.size("fields") != len(FULL_LAYOUT), F.lit("width"))
            .when(_too_long(F.col("fields")), F.lit("too_long")))


def classified_lines(lines: DataFrame) -> DataFrame:
    """Data lines with the reload's verdict as ``reason``."""
    return parsed_lines(lines).withColumn("reason", _reason())


def load_combined_data(lines: DataFrame) -> DataFrame:
    """Accepted lines of the full layout as 28 text columns, never NULL."""
    ok = classified_lines(lines).where(F.col("reason").isNull())
    return ok.select(F.col("file_name").alias("source_file"), "line_no",
                     *[F.col("fields")[i].alias(c) for i, c in enumerate(FULL_LAYOUT)])


def combined_data_rejects(lines: DataFrame) -> DataFrame:
    """Every data line the reload refuses, with its reason."""
    return (classified_lines(lines).where(F.col("reason").isNotNull())
            .select("file_name", "line_no", "line", "reason"))


def combined_by_name(lines: DataFrame) -> DataFrame:
    """Lines of every layout combined by column name (NULL where a file
    lacks a column); lines whose width differs from their header's are left
    out.

    Where each column sits is worked out once per file, on the narrow
    header side; each data line then only indexes its fields.
    """
    headers = (lines.where(F.col("line_no") == 1)
               .select("file_name", split_fields("line").alias("header"))
               .select("file_name",
                       _layout_name(F.col("header")).alias("layout"),
                       F.size("header").alias("width"),
                       F.struct(*[(F.array_position(F.col("header"), F.lit(c)) - 1).cast("int")
                                  .alias(c) for c in FULL_LAYOUT]).alias("at")))
    data = (lines.where(F.col("line_no") > 1)
            .select("file_name", "line_no", split_fields("line").alias("fields")))
    p = data.join(headers, "file_name").where(F.size("fields") == F.col("width"))

    def pick(name: str) -> Column:
        at = F.col(f"at.{name}")
        return F.when(at >= 0, F.get(F.col("fields"), at)).alias(name)

    return p.select(F.col("file_name").alias("source_file"), "line_no", "layout",
                    *[pick(c) for c in FULL_LAYOUT])


def csv_file_census(lines: DataFrame) -> DataFrame:
    """Per CSV file: layout, data lines, accepted and rejected counts and
    distinct seasons among its well-formed lines.

    The lines stay where they are read: each file's layout, width and season
    position come to them, and only counts are shuffled."""
    headers = (lines.where(F.col("line_no") == 1)
               .select("file_name", split_fields("line").alias("header"))
               .select("file_name", _layout_name(F.col("header")).alias("layout"),
                       F.size("header").alias("width"),
                       F.array_position("header", F.lit("season")).cast("int").alias("season_at")))
    c = (lines.where(F.col("line_no") > 1)
         .select("file_name", split_fields("line").alias("fields"))
         .join(held_by_all(headers), "file_name", "left")
         .select("file_name", _reason().alias("reason"),
                 F.when((F.size("fields") == F.col("width")) & (F.col("season_at") > 0),
                        F.get("fields", F.col("season_at") - 1)).alias("season")))
    per_file = c.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count_if(F.col("reason").isNull()).alias("accepted"),
        F.count_if(F.col("reason") == "width").alias("rejected_width"),
        F.count_if(F.col("reason") == "too_long").alias("rejected_long"),
        F.count_distinct("season").alias("seasons"))
    files = lines.select("file_name").distinct()
    j = files.join(headers, "file_name", "left").join(per_file, "file_name", "left")
    return j.select(
        "file_name",
        F.coalesce("layout", F.lit("other")).alias("layout"),
        *[F.coalesce(n, F.lit(0)).cast("long").alias(n)
          for n in ("data_lines", "accepted", "rejected_width", "rejected_long")],
        F.when(F.col("season_at") > 0, F.coalesce("seasons", F.lit(0))).cast("long").alias("seasons"))
