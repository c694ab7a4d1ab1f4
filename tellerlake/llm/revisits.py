"""Resolve not-modified revisit records in a web archive to their original content.

When a server responds with 304, the crawler stores only that response. If the validators match, the
page is reconstructed from the body of the latest earlier full response for the URL, with that
response's headers updated by the 304 (RFC 9111, sections 3.2 and 4.3.4).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    concat,
    lit,
    lower,
    split,
    struct,
    transform,
    when,
)

from tellerlake.llm.expressions import bind
from tellerlake.llm.urls import canonical_url
from tellerlake.llm.warc import header
from tellerlake.operators.ordered import SlicedWindow, preceding_max
from tellerlake.operators.skew import salted_join
from tellerlake.sources.folders import materialize

RESOLVED = "resolved"
NO_EARLIER_RESPONSE = "no_earlier_response"
NO_COMMON_VALIDATOR = "no_common_validator"
VALIDATOR_MISMATCH = "validator_mismatch"

# Headers that a 304 must not update: hop-by-hop headers, followed by those that describe the stored payload.
PROTECTED_HEADERS = """
    connection keep-alive proxy-authenticate proxy-authentication-info proxy-authorization proxy-connection
    te trailer transfer-encoding upgrade
    content-digest content-encoding content-length content-md5 content-range content-type
""".split()


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join each not-modified revisit in the output of ``parse_records`` to its original response.

    A revisit is a record with the server-not-modified profile, or a response with status 304. A full
    response has status 200 and is not truncated. The as-of join runs on headers only and splits
    skewed URLs into slices; payloads are joined afterwards.

    The response must be strictly earlier than the revisit, and ties between responses are broken by
    the highest record id. Responses are deduplicated, and those with a null id, URL or date are
    ignored. Every revisit row is returned, including duplicates; one with a null URL or date matches
    no response. Null headers are treated as empty, and other columns are ignored. Empty input returns
    an empty DataFrame.

    Returns:
        The revisit's ``record_id``, ``target_uri``, canonical ``url`` and ``warc_date``; its ``outcome``;
        the ``original_id`` and ``original_date`` of the matched response; and, if the outcome is
        ``RESOLVED``, the merged ``headers`` and the ``payload``.
    """
    warc_type = col("warc_type")
    status = col("status")
    is_full_response = (
        (warc_type == "response") & (status == 200) & ~col("truncated").eqNullSafe(True)
    )
    is_revisit = (warc_type == "revisit") & col("profile").endswith(
        "/server-not-modified"
    )
    captures = records.filter(
        is_full_response | is_revisit | (warc_type == "response") & (status == 304)
    ).select(
        canonical_url("target_uri").alias("url"),
        coalesce(is_full_response, lit(False)).alias("is_full"),
        coalesce("headers", array()).alias("headers"),
        *("warc_date", "record_id", "target_uri", "payload"),
    )
    # Flat join keys let the join reuse the shuffle that deduplicates responses.
    originals = (
        captures.filter("is_full")
        .groupBy(
            "url",
            col("warc_date").alias("original_date"),
            col("record_id").alias("original_id"),
        )
        .agg(F.max(struct("headers", "payload")).alias("stored"))
    )
    joined = salted_join(
        _with_latest_response(captures),
        originals,
        ["url", "original_date", "original_id"],
        "left",
    )

    revisit_headers = col("revisit.headers")
    stored_headers = col("stored.headers")
    validators_match = _validators_agree(revisit_headers, stored_headers)
    outcome = (
        when(col("original_id").isNull(), NO_EARLIER_RESPONSE)
        .when(validators_match.isNull(), NO_COMMON_VALIDATOR)
        .when(validators_match, RESOLVED)
        .otherwise(VALIDATOR_MISMATCH)
    )
    is_resolved = col("outcome") == RESOLVED
    return joined.withColumn("outcome", outcome).select(
        *(
            "record_id",
            "revisit.target_uri",
            "url",
            "warc_date",
            "outcome",
            "original_id",
            "original_date",
        ),
        when(is_resolved, _merge_headers(revisit_headers, stored_headers)).alias(
            "headers"
        ),
        when(is_resolved, col("stored.payload")).alias("payload"),
    )


def _with_latest_response(captures: DataFrame) -> DataFrame:
    """Return each revisit with the ``original_date`` and ``original_id`` of the latest earlier full response."""
    revisit_struct = when(~col("is_full"), struct("target_uri", "headers")).alias(
        "revisit"
    )
    capture_index = materialize(
        captures.select("url", "warc_date", "is_full", "record_id", revisit_struct)
    )
    has_join_keys = (
        col("url").isNotNull()
        & col("warc_date").isNotNull()
        & col("record_id").isNotNull()
    )
    # Revisits sort before full responses with the same timestamp, so only strictly earlier responses match.
    window = SlicedWindow(capture_index, ["url"], ["warc_date", "is_full", "record_id"])
    response_key = struct(
        col("warc_date").alias("original_date"), col("record_id").alias("original_id")
    )
    matched = window.add(
        capture_index,
        original=preceding_max(when(col("is_full") & has_join_keys, response_key)),
    )
    return materialize(
        matched.filter(~col("is_full")).select(*capture_index.columns, "original.*")
    )


def _validators_agree(revisit_headers: Column, stored_headers: Column) -> Column:
    """Compare ``ETag`` if both sides have one, otherwise ``Last-Modified``. Return null if neither is comparable.

    A strong ETag must equal the stored one. A weak ETag also matches its strong form.
    """
    revisit_etag = header(revisit_headers, "ETag")
    stored_etag = header(stored_headers, "ETag")
    etags_match = revisit_etag.isin(stored_etag, concat(lit("W/"), stored_etag))
    return coalesce(
        etags_match,
        header(revisit_headers, "Last-Modified")
        == header(stored_headers, "Last-Modified"),
    )


def _merge_headers(revisit_headers: Column, stored_headers: Column) -> Column:
    """Return the stored headers that are not overwritten, followed by the updates from the revisit.

    Headers listed in ``PROTECTED_HEADERS`` or in the revisit's ``Connection`` header are never updated.
    """

    def drop_headers(headers: Column, names: Column) -> Column:
        return bind(
            names,
            lambda excluded: F.filter(
                headers, lambda h: ~array_contains(excluded, lower(h["name"]))
            ),
        )

    def apply_updates(updates: Column) -> Column:
        return concat(
            drop_headers(
                stored_headers, transform(updates, lambda h: lower(h["name"]))
            ),
            updates,
        )

    hop_by_hop_names = split(
        lower(coalesce(header(revisit_headers, "Connection"), lit(""))), r"\s*,\s*"
    )
    return bind(
        drop_headers(revisit_headers, concat(lit(PROTECTED_HEADERS), hop_by_hop_names)),
        apply_updates,
    )
