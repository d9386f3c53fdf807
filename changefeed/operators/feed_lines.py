"""Validating and parsing landed CSV files that arrive as (file, line number, text) rows.

Every check is a built-in expression (regular expressions and ``try_`` parsers), so
a bad line never fails the job: it is flagged and can be quarantined. Lines are
never funnelled through one task per file: a file's header verdict is one small
aggregate row, joined back to its lines (broadcast when Spark measures it small).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changefeed import schemas
from changefeed.operators.skew import hot_keys, spread_join

# One CSV field: a quoted field (doubled inner quotes, commas allowed), an unquoted
# field that does not start with a quote and holds no comma, or nothing. The possessive
# repeats never step back, so a field of any length is matched without recursion.
FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^,"][^,]*+|)'
# The same, captured, with the comma before it. Lines get a leading comma before
# extraction, so no match is empty (an empty match would make the search skip a
# character and lose an empty first field).
FIELD_CAPTURE = r',("[^"]*+(?:""[^"]*+)*+"|[^,"][^,]*+|)'
DATE_SHAPE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIMESTAMP_SHAPE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}(Z|[+-][0-9]{2}:[0-9]{2})\z"
INTEGER_SHAPE = r"\A[+-]?[0-9]+\z"
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"

# Landing layout: landing/<feed>/load_date=YYYY-MM-DD/<name>.csv
FEED_OF_FILE = r"\Alanding/([^/]+)/"


def feed_of(file_name: Column) -> Column:
    return F.regexp_extract(file_name, FEED_OF_FILE, 1)


def strip_line_end(text: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(text, r"\r\z", "")


def expected_headers(feed_ddl: Mapping[str, str]) -> Column:
    """A map from feed name to its header line: the schema's names joined by commas."""
    pairs = []
    for feed, ddl in feed_ddl.items():
        pairs += [F.lit(feed), F.lit(",".join(schemas.column_names(ddl)))]
    return F.create_map(*pairs)


def header_verdicts(lines: DataFrame, feed_ddl: Mapping[str, str] = schemas.ENTITY_DDL) -> DataFrame:
    """One row per file that has a line 1: ``file_name`` and ``header_ok``.

    Only the line-1 rows are aggregated, so the data lines never take part.
    ``header_ok`` is true when line 1, without one leading byte-order mark and one
    trailing carriage return, equals the feed's column names joined by commas.
    """
    first = lines.where(F.col("line_no") == 1).groupBy("file_name").agg(F.max("line").alias("_header"))
    header = strip_line_end(F.regexp_replace(F.col("_header"), r"\A\x{FEFF}", ""))
    expected = expected_headers(feed_ddl)[feed_of(F.col("file_name"))]
    return first.select("file_name", F.coalesce(header == expected, F.lit(False)).alias("header_ok"))


def header_check(lines: DataFrame, feed_ddl: Mapping[str, str] = schemas.ENTITY_DDL) -> DataFrame:
    """One row per file: ``file_name``, ``header_ok`` and ``lines``, its number of lines."""
    counts = lines.groupBy("file_name").agg(F.count(F.lit(1)).cast("bigint").alias("lines"))
    verdicts = header_verdicts(lines, feed_ddl)
    joined = counts.join(verdicts, "file_name", "left")
    return joined.select("file_name", F.coalesce(F.col("header_ok"), F.lit(False)).alias("header_ok"), "lines")


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines after the header that are not blank, with ``text`` (no trailing carriage return)."""
    text = strip_line_end(F.col("line"))
    return lines.where((F.col("line_no") > 1) & (text != "")).withColumn("text", text)


def _unquote(raw: Column) -> Column:
    """A field's value: enclosing quotes removed, doubled quotes made single, empty as null."""
    inner = F.regexp_replace(raw.substr(F.lit(2), F.length(raw) - 2), '""', '"')
    value = F.when(raw.startswith('"'), inner).otherwise(raw)
    return F.when(value != "", value)


def _field_ok(value: Column, data_type: T.DataType) -> Column:
    """True when a field is empty or parses as ``data_type``."""
    if isinstance(data_type, T.DateType):
        ok = value.rlike(DATE_SHAPE) & F.try_to_date(value, "yyyy-MM-dd").isNotNull()
    elif isinstance(data_type, T.TimestampType):
        ok = value.rlike(TIMESTAMP_SHAPE) & F.try_to_timestamp(value, F.lit(TIMESTAMP_FORMAT)).isNotNull()
    elif isinstance(data_type, T.ByteType):
        number = value.try_cast("int")
        ok = value.rlike(INTEGER_SHAPE) & number.between(-128, 127)
    else:
        ok = F.lit(True)
    return value.isNull() | F.coalesce(ok, F.lit(False))


def _typed(value: Column, data_type: T.DataType) -> Column:
    if isinstance(data_type, T.DateType):
        return F.try_to_date(value, "yyyy-MM-dd")
    if isinstance(data_type, T.TimestampType):
        return F.try_to_timestamp(value, F.lit(TIMESTAMP_FORMAT))
    if isinstance(data_type, T.ByteType):
        number = value.try_cast("int")
        return F.when(number.between(-128, 127), number).cast("tinyint")
    return value.cast(data_type)


def _fields(ddl: str) -> list[T.StructField]:
    return schemas.struct_type(ddl).fields


# A well-formed line: fields as above, separated by commas.
LINE_SHAPE = r"\A" + FIELD + "(?:," + FIELD + r")*+\z"


def _once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add ``columns``, evaluated exactly once per row.

    They are produced by a one-row ``inline`` generator. A filter that uses them cannot
    be pushed below a generator, so the optimizer never copies their (regex) expressions
    into every condition that reads them.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(n) for n, c in columns.items()]))))


def split_fields(df: DataFrame, text: str, width: int) -> DataFrame:
    """Add ``_well_formed``, ``_count`` and ``_values`` (the first ``width`` field values) for column ``text``.

    The line is split once per row; every check then reads the one array of values.
    """
    line = F.col(text)
    split = _once(
        df,
        _parts=F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_CAPTURE), 1),
        _well_formed=line.rlike(LINE_SHAPE),
    )
    values = [_unquote(F.try_element_at(F.col("_parts"), F.lit(i + 1))) for i in range(width)]
    return _once(split, _count=F.size("_parts"), _values=F.array(*values)).drop("_parts")


def _row_ok(ddl: str) -> Column:
    """Whether the split line is a valid row of ``ddl``: right field count, every field of its type."""
    fields = _fields(ddl)
    ok = F.col("_well_formed") & (F.col("_count") == len(fields))
    for i, f in enumerate(fields):
        ok = ok & _field_ok(F.col("_values")[i], f.dataType)
    return ok


def validate_lines(lines: DataFrame, feed_ddl: Mapping[str, str] = schemas.ENTITY_DDL) -> DataFrame:
    """Every non-blank data line: ``file_name``, ``line_no``, ``feed``, ``text``, ``valid``, ``values``.

    A line is valid when its file's header is right, it has exactly the schema's number of
    fields (quoted fields may hold commas and doubled quotes; an unclosed quote is bad) and
    every non-empty field parses as its column's type. A bad header invalidates its file.
    ``values`` holds the line's field values (quotes removed, empty as null).
    """
    headers = header_verdicts(lines, feed_ddl).select("file_name", F.col("header_ok").alias("_header_ok"))
    width = max(len(_fields(ddl)) for ddl in feed_ddl.values())
    body = split_fields(data_lines(lines).withColumn("feed", feed_of(F.col("file_name"))), "text", width)
    valid = F.lit(False)
    for feed, ddl in feed_ddl.items():
        valid = F.when(F.col("feed") == feed, _row_ok(ddl)).otherwise(valid)
    # Large files are found on the raw lines, so that no line is split for the estimate.
    checked = spread_join(body, headers, "file_name", "left", hot=hot_keys(lines, "file_name"))
    return checked.select(
        "file_name",
        "line_no",
        "feed",
        "text",
        (F.coalesce(F.col("_header_ok"), F.lit(False)) & F.coalesce(valid, F.lit(False))).alias("valid"),
        F.col("_values").alias("values"),
    )


def parse_valid_lines(validated: DataFrame, feed: str, ddl: str) -> DataFrame:
    """The valid lines of one feed as typed rows: ``file_name``, ``line_no`` and the schema's columns."""
    rows = validated.where((F.col("feed") == feed) & F.col("valid"))
    typed = [_typed(F.col("values")[i], f.dataType).alias(f.name) for i, f in enumerate(_fields(ddl))]
    return rows.select("file_name", "line_no", *typed)


def quarantined_lines(validated: DataFrame) -> DataFrame:
    """The invalid lines with their file name, line number and text."""
    return validated.where(~F.col("valid")).select("file_name", "line_no", F.col("text").alias("line"))
