"""Strict parsing of delimited landing files that preserves malformed lines.

Spark's CSV reader is too lenient for banking data: it accepts padded numbers and partial dates,
and silently drops tab-only lines. Files are therefore read as text and validated field by field.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    bit_get,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    floor,
    get,
    length,
    lit,
    nullif,
    posexplode,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    substring,
    substring_index,
    trim,
    url_decode,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from tellerlake.functions.aggregates import zero_if_null
from tellerlake.sources.casts import DATE_PATTERN, DECLARED_FORMATS, TIME

SEPARATOR = "|"

# Candidate types for schema inference, in order of preference. Columns that match none fall back to string.
INFERRED_TYPES = ("int", "bigint", "double", "date", "timestamp")

# File extensions that Spark decompresses. The size of these files is a poor estimate of their uncompressed size.
_COMPRESSED_FILE_PATTERN = r"(?i)\.(bz2|deflate|gz|gzip|lz4|lzo|snappy|zst|zstd)$"


def write_landing_files(
    lines: DataFrame, folder: str, piece_lines: int = 100_000, by: Sequence[str] = ()
) -> None:
    """Append archived lines (``file_name``, ``line_no``, ``line_text``) to a landing folder as text files.

    Each source file is written in chunks under ``file=<name>/piece=<n>/`` so that large files can be
    written in parallel. Every chunk starts with the header.

    Args:
        by: Additional partition columns, placed above ``file`` in the folder hierarchy.
    """
    chunk_id = floor(col("line_no") / piece_lines).alias("piece")
    chunked_df = lines.select(
        *by, col("file_name").alias("file"), chunk_id, "line_no", "line_text"
    )
    header = coalesce(F.max(when(col("line_no") == 1, col("line_text"))), lit(""))
    headers = (
        chunked_df.groupBy(*by, "file")
        .agg(collect_set("piece").alias("pieces"), header.alias("line_text"))
        .select(
            *by,
            "file",
            explode("pieces").alias("piece"),
            lit(1).alias("line_no"),
            "line_text",
        )
    )
    partition_cols = [*by, "file", "piece"]
    sorted_df = (
        headers.unionByName(chunked_df.filter(col("line_no") > 1))
        .repartition(*partition_cols)
        .sortWithinPartitions(*partition_cols, "line_no")
    )
    sorted_df.drop("line_no").write.mode("append").partitionBy(*partition_cols).text(
        folder
    )


def scan_text(
    reader: DataFrameReader | DataStreamReader,
    folder: str,
    file_filter: Column | str = "true",
) -> DataFrame:
    """Read every line under a folder, along with its source ``file_name`` and file split.

    Args:
        file_filter: A predicate on ``_metadata``. Files that do not match are not opened.
    """
    path = col("_metadata.file_path")
    block_start = col("_metadata.file_block_start")
    return (
        reader.text(folder, recursiveFileLookup=True)
        .filter(file_filter)
        .select(
            _source_file_name(path),
            xxhash64(path, block_start).alias("split"),
            (block_start == 0).alias("first_split"),
            col("value").alias("line_text"),
        )
    )


def landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the distinct source ``file_name`` values under a folder without opening any files."""
    files = spark.read.load(folder, "binaryFile", recursiveFileLookup=True)
    return files.select(_source_file_name(col("_metadata.file_path"))).distinct()


def mark_headers(lines: DataFrame) -> DataFrame:
    """Flag the first line of each file from ``scan_text`` as its header, regardless of content.

    A task reads its splits sequentially, so the header is the first row of a file's first split. This uses
    one pass over Arrow batches because no built-in function can access the previous row without a shuffle.
    """

    def flag_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        previous_split = None
        for batch in batches:
            splits = batch["split"].to_numpy()
            is_split_start = np.append(
                splits[0] != previous_split, splits[1:] != splits[:-1]
            )
            previous_split = splits[-1]
            is_header = is_split_start & batch["first_split"].to_numpy(
                zero_copy_only=False
            )
            yield batch.select(["file_name", "line_text"]).add_column(
                1, "is_header", pa.array(is_header)
            )

    return lines.mapInArrow(
        flag_headers, "file_name string, is_header boolean, line_text string"
    )


def read_lines(
    spark: SparkSession, folder: str, whole_file_bytes: int = 4 * 2**20
) -> DataFrame:
    """Return the ``file_name``, ``is_header`` and ``line_text`` of every line under a folder.

    Args:
        whole_file_bytes: Uncompressed files up to this size are read whole, so their lines are numbered
            without leaving the JVM. Other files go through ``mark_headers``, with the same result.
    """
    is_small = (col("_metadata.file_size") <= whole_file_bytes) & ~col(
        "_metadata.file_name"
    ).rlike(_COMPRESSED_FILE_PATTERN)
    small_files = spark.read.text(
        folder, wholetext=True, recursiveFileLookup=True
    ).filter(is_small)
    lines_by_file = small_files.select(
        _source_file_name(col("_metadata.file_path")),
        _split_lines(col("value")).alias("lines"),
    )
    numbered_lines = lines_by_file.select(
        "file_name", posexplode_outer("lines").alias("position", "line_text")
    )
    small_file_lines = numbered_lines.select(
        "file_name", (col("position") == 0).alias("is_header"), "line_text"
    )
    return small_file_lines.unionByName(
        mark_headers(scan_text(spark.read, folder, ~is_small))
    )


def split_fields(line: Column, sep: str = SEPARATOR) -> Column:
    """Split a line on separators outside double quotes and strip the enclosing quotes."""
    escaped_sep = re.escape(sep)
    # Match up to the closing quote for a quoted field, otherwise up to the next separator.
    field_pattern = rf'("?)((?<=")[^"]*|[^{escaped_sep}]*)\1{escaped_sep}'
    quote_aware_fields = regexp_extract_all(
        concat(line, lit(sep)), lit(field_pattern), 2
    )
    return when(line.contains('"'), quote_aware_fields).otherwise(
        split(line, escaped_sep)
    )


def parse_lines(
    lines: DataFrame, schema: Mapping[str, str], sep: str = SEPARATOR
) -> DataFrame:
    """Parse lines into typed rows, skipping headers and lines that are empty or contain only spaces.

    Empty fields become null and strings are left unchanged. A line with the wrong field count or an
    invalid value has all fields set to null and its raw text stored in ``bad_line``.
    """
    return _parse(lines, schema, sep, _cast_to_declared_type)


def parse_inferred(
    lines: DataFrame,
    names: Sequence[str] | None = None,
    as_text: Collection[str] = (),
    sep: str = SEPARATOR,
) -> DataFrame:
    """Parse lines like ``parse_lines``, inferring each column's narrowest compatible type across all files.

    Args:
        names: Column names. By default they are read from the header, which all files must share.
        as_text: Columns that are always read as strings, such as phone numbers with a leading zero.
    """
    if names is None:
        headers = (
            lines.filter("is_header")
            .select(split_fields(col("line_text"), sep))
            .distinct()
            .take(2)
        )
        if len(headers) != 1:
            raise ValueError(
                f"columns can only be named from files with one common header, not from {headers}"
            )
        names = headers[0][0]
    complete_records = _split_records(lines, sep).filter(size("fields") == len(names))
    type_masks = (
        bit_and(_compatible_types_mask(get("fields", index)))
        for index in range(len(names))
    )
    inferred_types = complete_records.agg(*map(_narrowest_type, type_masks)).first()
    schema = {
        name: "timestamp_ntz" if kind == "timestamp" else kind
        for name, kind in zip(names, inferred_types)
    }
    schema |= {name: "string" for name in as_text if name in schema}
    return _parse(
        lines, schema, sep, lambda text, kind: when(text != "", text.try_cast(kind))
    )


def read_delimited(
    spark: SparkSession,
    folder: str,
    schema: Mapping[str, str] | None = None,
    sep: str = SEPARATOR,
) -> DataFrame:
    """Read all files under a folder, using ``parse_lines`` if a schema is given and ``parse_inferred`` otherwise."""
    lines = read_lines(spark, folder)
    return parse_lines(lines, schema, sep) if schema else parse_inferred(lines, sep=sep)


def infer_types(
    lines: DataFrame, file_columns: list[str], sep: str = SEPARATOR
) -> DataFrame:
    """Infer the narrowest compatible type for each column of each file.

    Only lines with the same field count as the header are considered. Lines are aggregated by field
    count before being joined to their header, so only aggregates are shuffled.
    """
    split_df = lines.select(
        *file_columns, "is_header", split_fields(col("line_text"), sep).alias("fields")
    )
    exploded_fields = posexplode("fields").alias("index", "text")
    cells = split_df.withColumn("width", size("fields")).select(
        *file_columns, "is_header", "width", exploded_fields
    )
    join_keys = [*file_columns, "width", "index"]
    column_stats = (
        cells.filter(~col("is_header"))
        .groupBy(*join_keys)
        .agg(
            bit_and(_compatible_types_mask(col("text"))).alias("types"),
            count_if(col("text") == "").alias("empty"),
        )
    )
    return (
        cells.filter("is_header")
        .join(column_stats, join_keys, "left")
        .select(
            *file_columns,
            (col("index") + 1).alias("position"),
            col("text").alias("column_name"),
            _narrowest_type(col("types")).alias("inferred_type"),
            zero_if_null("empty").alias("empty_count"),
        )
    )


def _split_lines(text: Column) -> Column:
    """Split file content as Spark's line reader does, dropping the byte order mark and the final line break."""
    return split(regexp_replace(text, r"\A\uFEFF|(?:\r\n?|\n)\z", ""), r"\r\n?|\n")


def _split_records(lines: DataFrame, sep: str) -> DataFrame:
    records = lines.filter(~col("is_header") & (trim("line_text") != ""))
    return records.withColumn("fields", split_fields(col("line_text"), sep))


def _parse(
    lines: DataFrame,
    schema: Mapping[str, str],
    sep: str,
    cast_field: Callable[[Column, str], Column],
) -> DataFrame:
    raw_fields = [get("fields", index) for index in range(len(schema))]
    typed_fields = {
        f"value_{index}": cast_field(raw_fields[index], kind)
        for index, kind in enumerate(schema.values())
    }
    field_checks = (
        (text == "") | col(name).isNotNull()
        for text, name in zip(raw_fields, typed_fields)
    )
    is_valid = reduce(operator.and_, field_checks, size("fields") == len(schema))
    return (
        _split_records(lines, sep)
        .withColumns(typed_fields)
        .withColumn("good", is_valid)
        .select(
            "file_name",
            *(
                when(col("good"), col(typed_col)).alias(name)
                for typed_col, name in zip(typed_fields, schema)
            ),
            when(~col("good"), col("line_text")).alias("bad_line"),
        )
    )


def _narrowest_type(fitting_types: Column) -> Column:
    candidates = (
        when(bit_get(fitting_types, lit(bit)) == 1, name)
        for bit, name in enumerate(INFERRED_TYPES)
    )
    return coalesce(*candidates, lit("string"))


def _compatible_types_mask(text: Column) -> Column:
    """Return a bitmask of the ``INFERRED_TYPES`` compatible with a value, or null if the value is empty."""

    def to_mask(*type_names: str) -> int:
        return sum(1 << INFERRED_TYPES.index(name) for name in type_names)

    # Range-check a bigint: each failed cast to int incurs an exception, and large IDs are common.
    number = text.try_cast("bigint")
    integer_mask = (
        when(number.between(-(2**31), 2**31 - 1), to_mask("int", "bigint", "double"))
        .when(number.isNotNull(), to_mask("bigint", "double"))
        .otherwise(to_mask("double"))
    )
    is_valid_date = substring(text, 1, 10).try_cast("date").isNotNull()
    return (
        when(text == "", None)
        .when(
            text.rlike(r"\A[+-]?\d+(\.\d+)?\z"),
            when(text.contains("."), to_mask("double")).otherwise(integer_mask),
        )
        .when(
            ~text.rlike(rf"\A{DATE_PATTERN}({TIME}(\.\d+)?)?\z") | ~is_valid_date,
            to_mask(),
        )
        .when(length(text) == 10, to_mask("date", "timestamp"))
        .otherwise(to_mask("timestamp"))
    )


def _cast_to_declared_type(text: Column, kind: str) -> Column:
    """Cast a field to its declared type, returning null if it is empty, malformed or invalid for that type."""
    if kind == "string":
        return when(text != "", text)
    return when(text.rlike(rf"\A{DECLARED_FORMATS[kind]}\z"), text.try_cast(kind))


def _source_file_name(path: Column) -> Column:
    partition_value = nullif(
        regexp_extract(path, r"/file=([^/]+)/piece=\d+/[^/]+$", 1), lit("")
    )
    # Paths are percent-encoded, and partition values were already encoded on write, so decode those twice.
    return _unescape(
        coalesce(_unescape(partition_value), substring_index(path, "/", -1))
    ).alias("file_name")


def _unescape(encoded_path: Column) -> Column:
    return url_decode(replace(encoded_path, lit("+"), lit("%2B")))
