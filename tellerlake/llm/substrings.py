"""Exact substring deduplication with a count-min sketch prefilter.

Grouping every window in a corpus would shuffle 28 bytes per window, even though most are unique.
Instead, windows are first counted in a count-min sketch (Cormode and Muthukrishnan, 2005), at four
bytes each. The sketch never underestimates, so it has no false negatives and few false positives,
and only the resulting candidates are grouped exactly.

The sketch must grow with the corpus to avoid saturation, so it is never collected or broadcast. It is
hash-partitioned into fixed-size *shards*, and the documents into fixed-size *blocks*:

1. Each block builds a sparse sketch of its windows and sends each shard its part.
2. Each shard merges the partial sketches and returns to each block a mask of candidate duplicates.
3. Each block sends one 128-bit digest per distinct candidate window.
4. Each shard groups by digest and returns to each block the windows that occur earlier elsewhere.
5. Each block removes those windows.

The texts are shuffled once, into blocks, and steps 1, 3 and 5 reuse that shuffle. Even a passage that
appears in every document adds only one entry per block to a shard.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    octet_length,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_128_digest

from tellerlake.operators.skew import HotKeys, num_shuffle_partitions

# Multiply-shift hashing: one odd multiplier per sketch row. The top bits of key * multiplier index the counter.
_ROW_MULTIPLIERS = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)
# Counters per entry in each row. This gives a false positive rate of about 1% for unique windows.
_COUNTERS_PER_ENTRY = 4

_CLEANED_SCHEMA = pa.schema(
    {
        "id": pa.int64(),
        "text": pa.binary(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "removed_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)


def remove_repeated_passages(
    docs: DataFrame,
    *,
    window_words: int = 20,
    block_bytes: int = 4 * 2**20,
    shard_bytes: int = 12 * 2**20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every word covered by a window of words that also occurs earlier in the corpus.

    Windows are ordered by integer document id, then by start position. Words are compared exactly,
    ignoring the whitespace between them, and duplicates are detected on the input before any removal.

    Every input row is returned, and other columns are ignored. A null text stays null and has no
    words; a text shorter than a window is unchanged. Rows that share an id are ordered arbitrarily,
    so one of a set of identical rows is kept intact and the rest are treated as duplicates. Rows with
    a null id pass through unchanged and do not affect other rows. Empty input produces empty output.

    Args:
        block_bytes: The average number of bytes of text per block.
        shard_bytes: The average number of bytes of text whose windows one shard counts. Both sizes bound
            task memory and never change the result. Every block sends one row to every shard, so above
            a terabyte, scale both with the square root of the corpus size to avoid many tiny rows.

    Returns:
        The id, the deduplicated text, ``n_words`` before removal, ``n_removed``, and
        ``removed_spans``: 0-based word ranges from ``start`` (inclusive) to ``end`` (exclusive).
    """
    if min(window_words, block_bytes, shard_bytes) < 1:
        raise ValueError("window_words, block_bytes and shard_bytes must be at least 1")
    texts = docs.select(
        col(id_col).cast("bigint").alias("id"),
        col(text_col).cast("binary").alias("text"),
    )
    (n_bytes,) = texts.agg(F.sum(octet_length("text"))).first()
    n_partitions = num_shuffle_partitions(docs.sparkSession)
    n_blocks, n_shards = (
        max(n_partitions, math.ceil((n_bytes or 0) / size))
        for size in (block_bytes, shard_bytes)
    )
    processor = _BlockProcessor(window_words, n_shards)

    def group_by_shard(df: DataFrame) -> GroupedData:
        # Shards are equally sized, so round-robin assignment balances better than hash partitioning.
        return df.repartitionById(n_partitions, "shard").groupBy("shard")

    blocks = texts.withColumn("block", _assign_block(texts, n_blocks)).groupBy("block")
    key_schema = "block bigint, shard int"
    sketches = blocks.applyInArrow(
        lambda rows: processor.sketch(rows), f"{key_schema}, entries array<int>"
    )
    estimates = group_by_shard(sketches).applyInArrow(
        _merge_sketches, f"{key_schema}, suspect array<boolean>"
    )
    candidates = blocks.cogroup(estimates.groupBy("block")).applyInArrow(
        lambda rows, block_estimates: processor.suspects(rows, block_estimates),
        f"{key_schema}, digests array<bigint>, ids array<bigint>, windows array<int>, repeats array<int>",
    )
    duplicates = group_by_shard(candidates).applyInArrow(
        _resolve_exact_duplicates, "block bigint, repeats array<int>"
    )
    cleaned_df = blocks.cogroup(duplicates.groupBy("block")).applyInArrow(
        lambda rows, block_duplicates: processor.cut(rows, block_duplicates),
        from_arrow_schema(_CLEANED_SCHEMA),
    )
    return cleaned_df.select(
        col("id").alias(id_col),
        col("text").cast("string").alias(text_col),
        "n_words",
        "n_removed",
        "removed_spans",
    )


def count_min_estimates(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build a count-min sketch from sparse entries and return each entry's estimate, an upper bound on its total."""
    width_bits = min(32, (_COUNTERS_PER_ENTRY * len(keys)).bit_length())
    estimates = np.full(len(keys), np.iinfo(np.uint32).max, np.uint32)
    for multiplier in _ROW_MULTIPLIERS:
        indices = (keys * np.uint32(multiplier)) >> np.uint32(32 - width_bits)
        counters = np.zeros(1 << width_bits, np.uint32)
        np.add.at(counters, indices, counts)
        np.minimum(estimates, counters[indices], out=estimates)
    return estimates


def _assign_block(texts: DataFrame, n_blocks: int) -> Column:
    """Assign each row to a block by hashing its id. Hot ids, such as frequent nulls, are salted to avoid skew."""
    hot_keys = HotKeys.find(texts, ["id"])
    salts = (
        [when(hot_keys.include(["id"]), xxhash64("text", spark_partition_id()))]
        if hot_keys
        else []
    )
    return pmod(xxhash64("id", *salts), lit(n_blocks))


@dataclass(frozen=True)
class _BlockProcessor:
    """The per-block processing steps. Each sorts the rows the same way, so window indices agree across steps."""

    window_words: int
    n_shards: int

    def sketch(self, rows: pa.Table) -> pa.Table:
        """Emit one entry per distinct window: a 31-bit sketch key and a flag bit set if it repeats in the block."""
        digests, _ = self._windows(rows)
        codes, is_first = _factorize_digests(digests)
        first_indices, shards = self._by_shard(digests, np.flatnonzero(is_first))
        entries = digests[first_indices, 1].astype(np.int32) & ~1 | (
            np.bincount(codes)[codes[first_indices]] > 1
        )
        target_shards = np.unique(shards)
        return _route_to_shards(
            rows, target_shards, entries=_split_by_shard(entries, shards, target_shards)
        )

    def suspects(self, rows: pa.Table, estimates: pa.Table) -> pa.Table:
        """Emit the block's first occurrence of each candidate window, and later occurrences as known duplicates."""
        digests, ids = self._windows(rows)
        _, is_first = _factorize_digests(digests)
        is_candidate = _flatten(estimates.sort_by("shard")["suspect"])
        windows, shards = (
            values[is_candidate]
            for values in self._by_shard(digests, np.flatnonzero(is_first))
        )
        target_shards = np.unique(shards)
        duplicates = np.flatnonzero(~is_first).astype(np.int32)
        # Known duplicates only pass through the shards. Distribute them evenly so a hot window causes no skew.
        split_offsets = np.linspace(
            0, len(duplicates), len(target_shards) + 1, dtype=np.int32
        )
        return _route_to_shards(
            rows,
            target_shards,
            digests=_split_by_shard(
                digests[windows].ravel(), shards.repeat(2), target_shards
            ),
            ids=_split_by_shard(ids[windows], shards, target_shards),
            windows=_split_by_shard(windows, shards, target_shards),
            repeats=pa.ListArray.from_arrays(split_offsets, duplicates),
        )

    def cut(self, rows: pa.Table, block_duplicates: pa.Table) -> pa.Table:
        """Remove duplicate windows from the block's documents."""
        rows = _sort_rows(rows)
        duplicates = np.sort(_flatten(block_duplicates["repeats"]))
        texts, n_words, spans, offset = [], [], [], 0
        for doc_id, text in zip(rows["id"].to_pylist(), rows["text"].to_pylist()):
            starts, ends = _word_bounds(text or b"")
            n_windows = (
                0 if doc_id is None else max(0, len(starts) - self.window_words + 1)
            )
            low, high = duplicates.searchsorted(
                np.array([offset, offset + n_windows], duplicates.dtype)
            )
            spans.append(
                _covered_spans(duplicates[low:high] - offset, self.window_words)
            )
            texts.append(
                _remove_spans(text, spans[-1], starts, ends) if spans[-1] else text
            )
            n_words.append(len(starts))
            offset += n_windows
        n_removed = [
            sum(end - start for start, end in doc_spans) for doc_spans in spans
        ]
        return pa.table(
            [rows["id"], texts, n_words, n_removed, spans], schema=_CLEANED_SCHEMA
        )

    def _windows(self, rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's digest, as two int64 values, and its document id."""
        rows = _sort_rows(rows).drop_null()
        digests = [
            _hash_windows(text, self.window_words) for text in rows["text"].to_pylist()
        ]
        ids = (
            rows["id"]
            .to_numpy()
            .repeat(
                np.array([len(doc_digests) // 16 for doc_digests in digests], np.int64)
            )
        )
        return np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2), ids

    def _by_shard(
        self, digests: np.ndarray, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the given window indices sorted by shard, along with their shard ids."""
        shards = (digests[windows, 0] % self.n_shards).astype(
            np.min_scalar_type(self.n_shards)
        )
        order = shards.argsort(kind="stable")
        return windows[order].astype(np.int32), shards[order]


def _merge_sketches(parts: pa.Table) -> pa.Table:
    entries = _flatten(parts["entries"]).view(np.uint32)
    is_candidate = count_min_estimates(entries >> 1, 1 + (entries & 1)) > 1
    candidate_masks = pa.ListArray.from_arrays(_offsets(parts["entries"]), is_candidate)
    return parts.select(["block", "shard"]).append_column("suspect", candidate_masks)


def _resolve_exact_duplicates(suspects: pa.Table) -> pa.Table:
    """Return each block's duplicate windows: all but the first occurrence of each digest, ordered by id, then block."""
    codes, _ = _factorize_digests(_flatten(suspects["digests"]).reshape(-1, 2))
    offsets = _offsets(suspects["ids"])
    is_first = np.ones(len(codes), bool)
    for sort_key in (
        _flatten(suspects["ids"]),
        suspects["block"].to_numpy().repeat(np.diff(offsets)),
    ):
        group_min = np.full(len(codes), sort_key.max())
        np.minimum.at(group_min, codes[is_first], sort_key[is_first])
        is_first &= sort_key == group_min[codes]
    dup_indices = np.flatnonzero(~is_first)
    new_dups = pa.ListArray.from_arrays(
        dup_indices.searchsorted(offsets), _flatten(suspects["windows"])[dup_indices]
    )
    known_dups = suspects.select(["block", "repeats"])
    return pa.concat_tables(
        [known_dups, pa.table([suspects["block"], new_dups], schema=known_dups.schema)]
    )


def _sort_rows(rows: pa.Table) -> pa.Table:
    return rows.sort_by([("id", "ascending"), ("text", "ascending")])


def _word_bounds(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of each word."""
    byte_values = np.frombuffer(b" " + text + b" ", np.uint8)
    is_space = (byte_values == 0x20) | ((byte_values >= 0x09) & (byte_values <= 0x0D))
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1])
    return boundaries[::2], boundaries[1::2]


def _hash_windows(text: bytes, window_words: int) -> bytes:
    """Return the concatenated 16-byte digests of all windows in the text."""
    normalized = b" ".join(text.split())
    starts, ends = _word_bounds(normalized)
    bounds = zip(starts.tolist(), ends[window_words - 1 :].tolist())
    return b"".join([xxh3_128_digest(normalized[start:end]) for start, end in bounds])


def _factorize_digests(digests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode digests in order of appearance, returning the codes and a first-occurrence mask."""
    values = pa.Array.from_buffers(
        pa.binary(16), len(digests), [None, pa.py_buffer(digests.ravel())]
    )
    codes = values.dictionary_encode().indices.to_numpy()
    return codes, np.diff(np.maximum.accumulate(codes), prepend=-1) > 0


def _covered_spans(
    window_starts: np.ndarray, window_words: int
) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent windows into word spans. ``window_starts`` must be sorted in ascending order."""
    if not len(window_starts):
        return []
    runs = np.split(
        window_starts, np.flatnonzero(np.diff(window_starts) > window_words) + 1
    )
    return [(int(run[0]), int(run[-1]) + window_words) for run in runs]


def _remove_spans(
    text: bytes, spans: list[tuple[int, int]], starts: np.ndarray, ends: np.ndarray
) -> bytes:
    """Remove each span and its trailing whitespace. A span that ends the text also loses its leading whitespace."""
    segments, position = [], 0
    for start, end in spans:
        if end < len(starts):
            segments.append(text[position : starts[start]])
            position = starts[end]
        else:
            segments.append(text[position : ends[start - 1] if start else 0])
            position = len(text)
    return b"".join([*segments, text[position:]])


def _route_to_shards(
    rows: pa.Table, shards: np.ndarray, **columns: pa.ListArray
) -> pa.Table:
    """Build one row per target shard, tagged with the block id of ``rows``."""
    return pa.table(
        {
            "block": pa.repeat(rows["block"][0], len(shards)),
            "shard": shards.astype(np.int32),
            **columns,
        }
    )


def _split_by_shard(
    values: np.ndarray, shards: np.ndarray, target_shards: np.ndarray
) -> pa.ListArray:
    """Split values into one list per target shard. The values must be sorted by shard."""
    return pa.ListArray.from_arrays(
        np.append(shards.searchsorted(target_shards), len(shards)), values
    )


def _flatten(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy()


def _offsets(lists: pa.ChunkedArray) -> np.ndarray:
    return np.append(0, pc.list_value_length(lists).to_numpy().cumsum())
