"""Parse distributor transaction files: small CSV documents, each with its own header.

Spark's CSV reader needs one schema for all files, so each document arrives as a row of text and
is parsed with array functions. A malformed file or line never affects the others.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    btrim,
    coalesce,
    col,
    concat,
    count,
    count_if,
    floor,
    get,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    substring_index,
    transform,
    when,
)

from fundlens.functions import as_column
from fundlens.functions.dates import parse_date
from fundlens.functions.numbers import parse_integer, parse_plain_decimal
from fundlens.functions.text import normalise_keyword, lookup, strip, strip_to_null
from fundlens.functions.vocabulary import respelled_type, standard_kyc
from fundlens.operators.conform import build_alias_map, add_pushdown_barrier

READ = "read"
SKIPPED = "skipped"
EMPTY = "empty"
REJECTED = "rejected"
MALFORMED, BAD_AMOUNT = "malformed", "bad_amount"

FIELD_PARSERS = {
    "transaction_id": parse_integer,
    "investor_id": parse_integer,
    "amfi_code": parse_integer,
    "transaction_date": parse_date,
    "transaction_type": respelled_type,
    "amount": parse_plain_decimal,
    "units": parse_plain_decimal,
    "state": as_column,
    "kyc_status": standard_kyc,
}

_ORIGIN_COLUMNS = ("file_id", "file_name", "received_at")
_LINES_PER_CHUNK = 2048
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_COMMA_AND_FIELD = rf',("{_QUOTED_TEXT}[^,]*+|[^,]*+)'


def inspect_files(files: DataFrame) -> DataFrame:
    """Add each file's ``header``, normalised to canonical column names, and its ``status``.

    A file is skipped if it lacks a ``.csv`` extension, empty if it is blank, and rejected if its
    header has duplicate columns. All other files are read.
    """
    aliases = build_alias_map(FIELD_PARSERS)
    first_line = btrim(substring_index("content", "\n", 1), lit(_BYTE_ORDER_MARK))
    header = transform(
        _split_fields(first_line),
        lambda name: coalesce(
            lookup(normalise_keyword(name), aliases), normalise_keyword(name)
        ),
    )
    status = (
        when(~col("file_name").endswith(".csv"), SKIPPED)
        .when(strip("content") == "", EMPTY)
        .when(size(array_distinct("header")) < size("header"), REJECTED)
        .otherwise(READ)
    )
    return add_pushdown_barrier(
        files.withColumn("header", header), "header"
    ).withColumn("status", status)


def parse_lines(files: DataFrame) -> DataFrame:
    """Parse each non-blank data line of the readable files into a typed row.

    ``reason`` holds the rejection reason and is null for accepted lines. Lines are repartitioned
    in chunks before parsing, so a very large file is spread across tasks.
    """
    field_indices = [
        array_position("header", name).cast("int") - 1 for name in FIELD_PARSERS
    ]
    lines = (
        inspect_files(files)
        .filter(col("status") == READ)
        .withColumns({"width": size("header"), "places": array(*field_indices)})
        .select(
            *_ORIGIN_COLUMNS, "width", "places", posexplode(split("content", r"\r?\n"))
        )
        .withColumnsRenamed({"pos": "offset", "col": "line"})
        .filter((col("offset") > 0) & (strip("line") != ""))
        .repartition("file_id", floor(col("offset") / _LINES_PER_CHUNK))
    )
    split_df = add_pushdown_barrier(
        lines.withColumn("fields", _split_fields(col("line"))), "fields"
    )
    # Raw field values in FIELD_PARSERS order; null if blank or missing from the file.
    raw_values = transform("places", lambda index: strip_to_null(get("fields", index)))
    typed_df = add_pushdown_barrier(
        split_df.withColumn("texts", raw_values), "texts"
    ).withColumns(
        {
            name: parse(col("texts")[i])
            for i, (name, parse) in enumerate(FIELD_PARSERS.items())
        }
    )
    reason = when(size("fields") != col("width"), MALFORMED).when(
        coalesce("amount", lit(0.0)) <= 0, BAD_AMOUNT
    )
    line_no = (col("offset") + 1).alias("line_no")
    return typed_df.select(
        *_ORIGIN_COLUMNS, line_no, "line", *FIELD_PARSERS, reason.alias("reason")
    )


def get_accepted_lines(lines: DataFrame) -> DataFrame:
    """Return the accepted lines in the transaction fact schema, with file ID and line number."""
    return lines.filter(col("reason").isNull()).select(
        "file_id", "line_no", *FIELD_PARSERS
    )


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the rejected lines with the details the distributor needs to correct them."""
    return lines.filter(col("reason").isNotNull()).select(
        "file_id", "file_name", "line_no", "line", "reason"
    )


def audit_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each file's status and its accepted and rejected line counts."""
    count_exprs = {
        "data_lines": count("*"),
        "malformed_lines": count_if(col("reason") == MALFORMED),
        "bad_amount_lines": count_if(col("reason") == BAD_AMOUNT),
        "accepted_lines": count_if(col("reason").isNull()),
    }
    counts = lines.groupBy("file_id").agg(
        *[expr.alias(name) for name, expr in count_exprs.items()]
    )
    statuses = inspect_files(files).select("file_id", "file_name", "status")
    return statuses.join(counts, "file_id", "left").fillna(0, subset=list(count_exprs))


def _split_fields(line: Column) -> Column:
    """Split a CSV record into fields. Only lines with quotes need regex extraction."""
    fields = regexp_extract_all(concat(lit(","), line), lit(_COMMA_AND_FIELD))
    return when(line.contains('"'), transform(fields, _unquote)).otherwise(
        split(line, ",")
    )


def _unquote(field: Column) -> Column:
    inner = regexp_replace(field, rf'\A"({_QUOTED_TEXT})"?', "$1")
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )
