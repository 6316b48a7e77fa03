"""Landing delimited text records as typed staging rows.

Each record is one line of a landed file. Rules:

* one trailing carriage return is dropped; line 1 of a file is its header and
  yields no row; a line that is then empty is blank and yields no row;
* fields are separated by commas outside quotes; a quoted field opens and
  closes with a double quote, a doubled quote inside stands for one; text
  after a closing quote, or a quote that never closes, makes the line invalid;
* a valid line has exactly 21 fields in staging column order; an unquoted
  empty field is NULL, a quoted empty field the empty string, other text is
  kept exactly;
* integer, date and decimal fields that are not empty must parse fully:
  optional minus and digits within the type's range, real ``yyyy-MM-dd``
  dates, decimals within precision and at most the column's scale.

Everything is expressed with Spark SQL string and regex functions (Java
regular expressions with possessive quantifiers, so long quoted fields do
not recurse), so parsing runs inside whole-stage code generation on the
executors; no Python runs per line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.schema import STAGING_FIELDS

# One field: a quoted field, an unquoted field not starting with a quote, or nothing.
FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^,"][^,]*|'
LINE_PATTERN = rf"^(?:{FIELD_PATTERN})(?:,(?:{FIELD_PATTERN})){{{len(STAGING_FIELDS) - 1}}}\z"
# Applied to ',' + line: every match consumes its leading comma, so empty fields are never skipped.
TOKEN_PATTERN = r',("(?:[^"]++|"")*+"|[^,]*)'

# Anchored with \z: in Java regular expressions '$' also matches before a trailing line terminator.
INTEGER_PATTERN = r"^-?[0-9]+\z"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

LANDED_COLUMNS = [n for n, _ in STAGING_FIELDS] + ["file_name", "line_no"]
QUARANTINE_COLUMNS = ["record_id", "file_name", "line_no", "line"]


def _body(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.when(line.endswith("\r"), F.expr("substring(line, 1, length(line) - 1)")).otherwise(line)


def _field_value(token: Column) -> Column:
    """Unquote a raw field: NULL for an unquoted empty field, the text otherwise."""
    quoted = F.regexp_replace(token.substr(F.lit(2), F.length(token) - 2), '""', '"')
    return F.when(token.startswith('"'), quoted).when(token == "", F.lit(None).cast("string")).otherwise(token)


def _typed(text: Column, dtype: T.DataType) -> tuple[Column, Column]:
    """(value, ok) of one field's text for the column type; empty text is NULL and ok."""
    empty = text.isNull() | (text == "")
    if isinstance(dtype, T.StringType):
        return text, F.lit(True)
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        value = F.when(text.rlike(INTEGER_PATTERN), text.try_cast(dtype))
    elif isinstance(dtype, T.DateType):
        value = F.when(text.rlike(DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))
    elif isinstance(dtype, T.DecimalType):
        pattern = rf"^-?[0-9]+(\.[0-9]{{1,{dtype.scale}}})?\z" if dtype.scale else INTEGER_PATTERN
        value = F.when(text.rlike(pattern), text.try_cast(dtype))
    else:
        raise TypeError(f"no landing rule for {dtype}")
    return F.when(empty, F.lit(None).cast(dtype)).otherwise(value), empty | value.isNotNull()


def parse_records(text: DataFrame) -> DataFrame:
    """Classify and parse every record.

    Adds ``kind`` ('header', 'blank' or 'data'), ``valid`` (data lines that pass
    every rule) and the 21 typed staging columns (meaningful when valid).
    """
    body = _body(F.col("line"))
    staged = text.select("record_id", "file_name", "line_no", "line", body.alias("_body"))
    kind = (
        F.when(F.col("line_no") == 1, F.lit("header"))
        .when(F.col("_body") == "", F.lit("blank"))
        .otherwise(F.lit("data"))
    )
    staged = staged.select(
        "*",
        kind.alias("kind"),
        F.col("_body").rlike(LINE_PATTERN).alias("_shape_ok"),
        F.regexp_extract_all(F.concat(F.lit(","), F.col("_body")), F.lit(TOKEN_PATTERN), F.lit(1)).alias("_tokens"),
    )
    # Unquote every field with one array transform, keeping the generated code small.
    staged = staged.withColumn("_fields", F.transform("_tokens", _field_value))
    texts = [F.get(F.col("_fields"), i).alias(f"_t{i}") for i in range(len(STAGING_FIELDS))]
    staged = staged.select("record_id", "file_name", "line_no", "line", "kind", "_shape_ok", *texts)
    typed = []
    for i, (name, dtype) in enumerate(STAGING_FIELDS):
        value, ok = _typed(F.col(f"_t{i}"), dtype)
        typed += [value.alias(name), ok.alias(f"_ok{i}")]
    staged = staged.select("record_id", "file_name", "line_no", "line", "kind", "_shape_ok", *typed)
    all_ok = F.lit(True)
    for i in range(len(STAGING_FIELDS)):
        all_ok = all_ok & F.coalesce(F.col(f"_ok{i}"), F.lit(False))
    valid = (F.col("kind") == "data") & F.col("_shape_ok") & all_ok
    names = [n for n, _ in STAGING_FIELDS]
    return staged.select("record_id", "file_name", "line_no", "line", "kind", valid.alias("valid"), *names)


def landed_rows(parsed: DataFrame) -> DataFrame:
    """Typed staging rows of valid data lines, with their file name and line number."""
    return parsed.where(F.col("valid")).select(*LANDED_COLUMNS)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Data lines that failed a rule, with file name, line number and raw text."""
    return parsed.where((F.col("kind") == "data") & ~F.col("valid")).select(*QUARANTINE_COLUMNS)


OUTCOME = "outcome"


def landing_outcomes(parsed: DataFrame) -> DataFrame:
    """Every data line once, with ``outcome`` 'loaded' or 'rejected', typed columns and raw text.

    Stored partitioned by outcome, one parse and one write give both the staging
    rows (``outcome = 'loaded'``) and the quarantine (``outcome = 'rejected'``).
    """
    outcome = F.when(F.col("valid"), F.lit("loaded")).otherwise(F.lit("rejected"))
    data = parsed.where(F.col("kind") == "data")
    return data.select(*LANDED_COLUMNS, "record_id", "line", outcome.alias(OUTCOME))


def loaded_part(outcomes: DataFrame) -> DataFrame:
    return outcomes.where(F.col(OUTCOME) == "loaded").select(*LANDED_COLUMNS)


def rejected_part(outcomes: DataFrame) -> DataFrame:
    return outcomes.where(F.col(OUTCOME) == "rejected").select(*QUARANTINE_COLUMNS)


def land_order_lines(text: DataFrame) -> DataFrame:
    return landed_rows(parse_records(text))


def landing_rejects_by_file(text: DataFrame) -> DataFrame:
    """Per file: data lines, lines loaded, lines rejected and blank lines (line 1 excluded)."""
    parsed = parse_records(text)
    return parsed.groupBy("file_name").agg(
        F.count_if(F.col("kind") == "data").alias("data_lines"),
        F.count_if(F.col("valid")).alias("loaded_lines"),
        F.count_if((F.col("kind") == "data") & ~F.col("valid")).alias("rejected_lines"),
        F.count_if(F.col("kind") == "blank").alias("blank_lines"),
    ).orderBy("file_name")
