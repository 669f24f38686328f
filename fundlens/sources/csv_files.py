"""Read and write CSV with a header, using a dialect that round-trips values exactly.

Padding, commas, quotes and line breaks are preserved, as is the difference between null (an
empty field) and an empty string (``""``).

Input files of any size are read line by line, so they are splittable across tasks and may mix LF
and CRLF. Only files with multiline quoted values have their records reassembled before parsing.
Blank lines are skipped; every other record is either parsed or flagged as malformed.
"""

import re
from collections import deque
from collections.abc import Iterable, Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_list,
    collect_set,
    from_csv,
    lit,
    min_by,
    monotonically_increasing_id,
    rtrim,
    struct,
    when,
)
from pyspark.sql.types import StructType

from fundlens.errors import LayoutError
from fundlens.functions.text import WHITE_SPACE, strip
from fundlens.operators.conform import add_pushdown_barrier
from fundlens.runtime import register_module_by_value

register_module_by_value(__name__)

# Lineage column: a row's source ``file``, raw ``record`` and parse error (``flaw``), if any.
ORIGIN_COLUMN = "_origin"
UNCLOSED_QUOTE = "unclosed_quote"
WRONG_FIELD_COUNT = "wrong_field_count"

# Each part file is read back by a single task, so cap its size regardless of partition size.
ROWS_PER_FILE = 250_000

# Config key for the compression codec of full dataset outputs; "none" writes plain text.
COMPRESSION_SETTING = "spark.fundlens.csv.compression"
# Higher gzip levels are much slower for little extra compression.
_GZIP_LEVEL = {"zlib.compress.level": "FOUR"}

# A quote that is still open after this many characters is treated as unclosed.
MAX_RECORD_CHARS = 1 << 24
_RECORDS_PER_BATCH = 4096

_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# This Unicode noncharacter never occurs in text. Spark reads "" as null unless nullValue is set.
_SENTINEL_CHAR = chr(0xFDD0)

# A quote opens a value only at the start of a field; inside the value it is escaped by doubling.
_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
_ENDS_INSIDE_QUOTES = rf'\A(?:(?:"{_QUOTED_TEXT}"|(?!"))[^,]*+,)*+"{_QUOTED_TEXT}$'


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read all records of an input file or folder as string columns plus ``ORIGIN_COLUMN``.

    A record with an unclosed quote or the wrong field count is flagged as malformed and never
    affects adjacent records. Raises ``LayoutError`` if the files have inconsistent headers.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        col("_metadata.file_path").alias("file"),
        struct("_metadata.file_block_start", monotonically_increasing_id()).alias(
            "place"
        ),
        col("value").alias("record"),
    )
    column_names, multiline_files = _inspect_files(lines)
    # With a separator that never occurs, the CSV reader returns whole lines, minus file headers.
    records = spark.read.csv(
        path, "record string", sep=_SENTINEL_CHAR, quote="", lineSep="\n", header=True
    ).select(
        col("_metadata.file_path").alias("file"), "record", lit(False).alias("unclosed")
    )
    if not multiline_files:
        return _parse_fields(records, column_names)
    is_multiline = col("file").isin(multiline_files)
    return _parse_fields(
        records.filter(~is_multiline).union(
            _parse_multiline_records(lines.filter(is_multiline), column_names)
        ),
        column_names,
    )


def filter_well_formed(records: DataFrame) -> DataFrame:
    """Return the well-formed rows from :func:`read_records`, without the lineage column."""
    return records.filter(col(ORIGIN_COLUMN)["flaw"].isNull()).drop(ORIGIN_COLUMN)


def filter_malformed(records: DataFrame, extra_reason: Column) -> DataFrame:
    """Return ``file``, ``record`` and ``reason`` for rows with a parse error or an extra reason."""
    reason = coalesce(col(ORIGIN_COLUMN)["flaw"], extra_reason).alias("reason")
    return records.select(
        f"{ORIGIN_COLUMN}.file", f"{ORIGIN_COLUMN}.record", reason
    ).dropna(subset="reason")


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an input file or folder as string columns, failing on any malformed record."""
    records = read_records(spark, path)
    if bad_row := filter_malformed(records, lit(None)).first():
        raise LayoutError(f"{bad_row.reason} in {bad_row.file}: {bad_row.record}")
    return records.drop(ORIGIN_COLUMN)


def read_output_csv(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read :func:`csv_writer` output. Rows per file are capped, so files need not be splittable."""
    reader = spark.read.options(
        **_DIALECT, header=True, enforceSchema=False, multiLine=True
    )
    return reader.csv(path, schema, nullValue=_SENTINEL_CHAR)


def csv_writer(df: DataFrame, compress: bool = False) -> DataFrameWriter:
    """Return a writer for ``df`` that uses the same dialect as :func:`read_csv`."""
    writer = df.write.format("csv").option("maxRecordsPerFile", ROWS_PER_FILE)
    if compress:
        codec = df.sparkSession.conf.get(COMPRESSION_SETTING, "gzip")
        writer = writer.options(**_GZIP_LEVEL, compression=codec)
    return writer.options(**_DIALECT, header=True, timestampFormat=_TIMESTAMP_FORMAT)


def _inspect_files(lines: DataFrame) -> tuple[list[str], list[str]]:
    """Validate headers; return the column names and the files where a line ends inside quotes."""
    record = col("record")
    has_open_quote = record.contains('"') & record.rlike(_ENDS_INSIDE_QUOTES)
    files = (
        lines.filter(strip(record) != "")
        .groupBy("file")
        .agg(
            min_by(record, "place").alias("header"),
            # collect_set makes Spark use hash aggregation instead of sorting every line.
            array_contains(collect_set(has_open_quote), True).alias("tangled"),
        )
    )
    multiline_files = collect_list(when(col("tangled"), col("file")))
    header_groups = sorted(
        files.groupBy("header").agg(F.min("file"), multiline_files).collect()
    )
    headers = {
        file: _fields(header.lstrip(_BYTE_ORDER_MARK))
        for header, file, _ in header_groups
    }
    normalised = {
        tuple(name.strip().lower() for name in names): f for f, names in headers.items()
    }
    if len(normalised) > 1:
        raise LayoutError(
            "{} and {} have different headers".format(*normalised.values())
        )
    column_names = [
        name or f"_c{i}" for i, name in enumerate(next(iter(headers.values()), []))
    ]
    if len(set(map(str.lower, column_names))) < len(column_names):
        raise LayoutError(f"The header of {next(iter(headers))} names a column twice")
    return column_names, [
        file for _, _, group_files in header_groups for file in group_files
    ]


def _parse_multiline_records(lines: DataFrame, column_names: list[str]) -> DataFrame:
    """Reassemble records, skipping headers. Each file's lines stream through one task in order."""

    def assemble_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for file, file_rows in groupby(rows, key=lambda row: row[0]):
            records = islice(
                _assemble_records((line for _, line in file_rows), len(column_names)),
                1,
                None,
            )
            while chunk := list(islice(records, _RECORDS_PER_BATCH)):
                raw_records, unclosed = zip(*chunk)
                columns = {
                    "file": [file] * len(chunk),
                    "record": raw_records,
                    "unclosed": unclosed,
                }
                yield pa.record_batch(columns)

    sorted_lines = (
        lines.repartition("file").sortWithinPartitions("file", "place").drop("place")
    )
    return sorted_lines.mapInArrow(
        assemble_partition, "file string, record string, unclosed boolean"
    )


def _assemble_records(
    lines: Iterable[str], field_count: int
) -> Iterator[tuple[str, bool]]:
    """Yield each record with a flag that marks a single line with an unclosed quote.

    Lines are concatenated only if the result has ``field_count`` fields. Otherwise the opening
    line is emitted on its own and the following lines are pushed back to be parsed again.
    """
    line_iter, pushback = iter(lines), deque()

    def next_line() -> str | None:
        return pushback.popleft() if pushback else next(line_iter, None)

    while (line := next_line()) is not None:
        if not re.match(_ENDS_INSIDE_QUOTES, line):
            if line.strip(WHITE_SPACE):
                yield line, False
            continue
        parts, size, closed = [line], len(line), False
        while (
            not closed and size < MAX_RECORD_CHARS and (line := next_line()) is not None
        ):
            parts.append(line)
            size += len(line) + 1
            if not re.match(rf'{_QUOTED_TEXT}(?:$|",|"\r?$)', line):
                break
            closed = not re.match(_ENDS_INSIDE_QUOTES, f'"{line}')
        record = "\n".join(parts)
        if closed and len(_fields(record)) == field_count:
            yield record, False
        else:
            yield parts[0], True
            pushback.extendleft(reversed(parts[1:]))


def _fields(record: str) -> list[str]:
    matches = re.findall(
        rf',(?:"({_QUOTED_TEXT})")?([^,]*)', "," + record.removesuffix("\r")
    )
    return [quoted.replace('""', '"') + unquoted for quoted, unquoted in matches]


def _parse_fields(records: DataFrame, column_names: list[str]) -> DataFrame:
    schema = ", ".join(
        [*(f"f{i} string" for i in range(len(column_names))), "misfit string"]
    )
    options = {
        **_DIALECT,
        "nullValue": _SENTINEL_CHAR,
        "columnNameOfCorruptRecord": "misfit",
    }
    parsed = records.withColumn("record", rtrim("record", lit("\r"))).withColumn(
        "fields", from_csv("record", schema, options)
    )
    parse_error = when(col("unclosed"), UNCLOSED_QUOTE).when(
        col("fields.misfit").isNotNull(), WRONG_FIELD_COUNT
    )
    return add_pushdown_barrier(parsed, "fields").select(
        *[col(f"fields.f{i}").alias(name) for i, name in enumerate(column_names)],
        struct("file", "record", parse_error.alias("flaw")).alias(ORIGIN_COLUMN),
    )
