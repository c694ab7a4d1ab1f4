"""Read web archives (WARC 1.0 and 1.1, ISO 28500) into DataFrames."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    get,
    instr,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    when,
    xxhash64,
)

from tellerlake.functions import ColumnOrName, as_column, explode_rows

_BLANK_LINE = "\r\n\r\n"
_VERSION = "WARC/1."
_CONTENT_LENGTH = re.compile(
    rb"^content-length:[ \t]*(\d{1,18})", re.IGNORECASE | re.MULTILINE
)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped archives and apply ``parse_records``. Files are streamed, not loaded whole.

    Spark splits a file at every apparent record boundary, and the chunks are reassembled until a
    record reaches its declared length, so a payload may contain a nested archive. Such a record is
    truncated only if an input split of an uncompressed file ends inside its payload.
    """
    chunks = spark.read.text(path, lineSep=_BLANK_LINE + _VERSION)
    split_id = xxhash64("_metadata.file_path", "_metadata.file_block_start")
    records = chunks.select(
        split_id.alias("split"), col("value").cast("binary")
    ).mapInArrow(_frame_records, "record binary")
    return parse_records(records)


def parse_records(records: DataFrame, record_col: str = "record") -> DataFrame:
    """Parse raw WARC records using only built-in functions. Payloads are preserved byte for byte.

    There is one row per input row, and other columns are ignored. Fields missing from a null, empty
    or malformed record are null, except ``headers``, which is an empty array.

    Returns:
        ``record_id``, ``warc_type``, ``target_uri``, ``warc_date``, ``profile``, ``truncated`` (flagged as
        truncated, or a length mismatch), and the HTTP message's ``status``, ``headers`` (``name`` and
        ``value``, in order) and ``payload``. The payload of a non-HTTP record is its entire content block.
    """
    raw_df = records.select(col(record_col).cast("binary").alias("record"))
    warc_df = raw_df.select(
        "record", _extract_header_block("record").alias("head")
    ).select(
        _parse_header_fields("head").alias("warc"),
        _extract_body("record", "head").alias("rest"),
    )
    content_length = header("warc", "Content-Length").try_cast("int")
    block_df = warc_df.select(
        "warc",
        content_length.alias("declared"),
        substring("rest", 1, content_length).alias("block"),
    )
    is_http = substring("block", 1, 5) == lit(b"HTTP/")
    message_df = block_df.withColumn(
        "head", when(is_http, _extract_header_block("block"))
    )
    is_complete = header("warc", "WARC-Truncated").isNull() & (
        length("block") == col("declared")
    )
    fields = {
        "record_id": header("warc", "WARC-Record-ID"),
        "warc_type": lower(header("warc", "WARC-Type")),
        "target_uri": btrim(header("warc", "WARC-Target-URI"), lit("<>")),
        "warc_date": header("warc", "WARC-Date").try_cast("timestamp_ntz"),
        "profile": btrim(header("warc", "WARC-Profile"), lit("<>")),
        "truncated": ~coalesce(is_complete, lit(False)),
        "status": regexp_extract("head", r"^HTTP/\S+ +(\d{3})", 1).try_cast("int"),
        "headers": coalesce(_parse_header_fields("head"), array()),
        "payload": coalesce(_extract_body("block", "head"), "block"),
    }
    # Use a generator, since a filter pushed below a projection would re-parse the record for every predicate.
    return message_df.select(explode_rows(fields))


def header(headers: ColumnOrName, name: str) -> Column:
    """Return a header's first value, matching its name case-insensitively; null if it is missing."""
    return get(
        F.filter(headers, lambda field: lower(field["name"]) == name.lower()), 0
    )["value"]


def _extract_header_block(message: ColumnOrName) -> Column:
    """Return a binary message up to its first blank line. The cast preserves all bytes, even invalid UTF-8."""
    return substring_index(as_column(message).cast("string"), _BLANK_LINE, 1)


def _extract_body(message: ColumnOrName, header_block: ColumnOrName) -> Column:
    return substring(
        message, octet_length(header_block) + len(_BLANK_LINE) + 1, length(message)
    )


def _parse_header_fields(header_block: ColumnOrName) -> Column:
    """Parse the name/value fields after a header block's first line, unfolding continuation lines."""
    lines = regexp_extract_all(
        regexp_replace(header_block, r"\r\n[ \t]+", " "),
        lit(r"\n([^:\s]+:[^\r\n]*)"),
        1,
    )

    def parse_field(line: Column) -> Column:
        value = btrim(substr(line, instr(line, ":") + 1), lit(" \t"))
        return struct(substring_index(line, ":", 1).alias("name"), value.alias("value"))

    return transform(lines, parse_field)


def _frame_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    blank_line = _BLANK_LINE.encode()
    version = _VERSION.encode()
    record = bytearray()
    expected_length = 0
    current_split_id = None
    for batch in batches:
        output_records = []
        for split_id, chunk in zip(
            batch["split"].to_pylist(), batch["value"].to_pylist()
        ):
            if split_id == current_split_id and len(record) < expected_length:
                record += blank_line + version + chunk
                continue
            if record:
                output_records.append(bytes(record))
            record = bytearray(chunk if chunk.startswith(version) else version + chunk)
            current_split_id = split_id
            header_length = record.find(blank_line) + len(blank_line)
            length_match = _CONTENT_LENGTH.search(bytes(record[:header_length]))
            expected_length = (
                header_length + int(length_match[1]) if length_match else 0
            )
        yield pa.record_batch({"record": pa.array(output_records, pa.binary())})
    if record:
        yield pa.record_batch({"record": [bytes(record)]})
