"""An exact edit-distance self-join that avoids comparing all pairs.

Split a string into k + 3 segments. Up to k edits leave at least three segments unchanged, so any
string within k edits contains those three, shifted by at most k positions. Strings are therefore
bucketed on each combination of three segments and compared only within a bucket. This extends the
pigeonhole filter of Li et al., "Pass-Join" (2011), which matches on a single segment.

Many strings can share three segments, as with a common surname. The remainders of a matching pair
are still within k edits, so an oversized bucket is split by applying the same rule to the remainders.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate, combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    explode,
    greatest,
    inline,
    length,
    levenshtein,
    lit,
    struct,
    substring,
    xxhash64,
)

from tellerlake.functions import constant_structs
from tellerlake.operators.rows import union_all
from tellerlake.operators.skew import salted_join, num_shuffle_partitions
from tellerlake.sources.folders import materialize

_MATCHING_SEGMENTS = 3
# A remainder up to this length is resolved by one more split.
_SHORT_REMAINDER_LENGTH = 8


def find_similar_pairs(
    df: DataFrame,
    block_cols: Sequence[str],
    text_col: str,
    max_edits: int,
    crowd: int = 100,
) -> DataFrame:
    """Find all pairs of distinct strings in the same block with an edit distance of at most ``max_edits``.

    Args:
        block_cols: Non-null blocking columns on which a pair must match.
        crowd: Bucket size threshold. A bucket with more original strings than this is split again before
            comparison. The threshold is scaled up for long remainders, which cost more to split.

    Returns:
        One row per pair: the blocking columns, ``text_a``, ``text_b`` and their ``distance`` in code points.
    """
    texts = df.select(
        struct(*block_cols).alias("block"), col(text_col).alias("text")
    ).distinct()
    # Emit each string twice, once for the original side of a pair and once for the edited side.
    entries = texts.withColumns(
        {
            "bucket": xxhash64("block"),
            "rest": col("text"),
            "edited": explode(lit([False, True])),
        }
    )
    pair_dfs = []
    # Each pass shortens the remainders by a fixed fraction, so few passes are needed, usually one.
    while True:
        entries = _split_buckets(entries, max_edits)
        oversized_df = _oversized_buckets(entries, max_edits, crowd)
        if oversized_df.isEmpty():
            return union_all(
                [*pair_dfs, _compare_candidates(entries, max_edits)]
            ).distinct()
        flagged_df = materialize(salted_join(entries, oversized_df, ["bucket"], "left"))
        pair_dfs.append(
            _compare_candidates(flagged_df.filter(col("crowded").isNull()), max_edits)
        )
        # Deduplicate, since many alignments of a repetitive string leave the same remainder.
        entries = flagged_df.filter("crowded").drop("crowded").distinct()


def _alignments(max_edits: int) -> Column:
    """Enumerate each combination of unchanged segments and the shifts that edits to the others can cause.

    The edited string is assumed to be the longer of a pair, so ``growth`` is never negative.
    """
    segments = range(max_edits + _MATCHING_SEGMENTS)
    alignments = set()
    for edited in combinations(segments, max_edits):
        unchanged = tuple(segment for segment in segments if segment not in edited)
        for length_deltas in product(
            range(-max_edits, max_edits + 1), repeat=max_edits
        ):
            if sum(map(abs, length_deltas)) <= max_edits and sum(length_deltas) >= 0:
                delta_by_segment = dict(zip(edited, length_deltas))
                shifts = list(
                    accumulate(delta_by_segment.get(segment, 0) for segment in segments)
                )
                alignments.add(
                    (
                        unchanged,
                        tuple(shifts[segment] for segment in unchanged),
                        sum(length_deltas),
                    )
                )
    rows = [
        {
            "kept": unchanged,
            "shifts": shifts,
            "growth": growth,
            "moved": any((*shifts, growth)),
        }
        for unchanged, shifts, growth in sorted(alignments)
    ]
    return constant_structs(
        rows, "kept array<int>, shifts array<int>, growth int, moved boolean"
    )


def _split_buckets(entries: DataFrame, max_edits: int) -> DataFrame:
    """Assign each entry to one sub-bucket per alignment and remove the matched segments from ``rest``."""
    # Each entry explodes into dozens of rows, which Spark can't anticipate when coalescing small partitions.
    repartitioned_df = entries.repartition(
        num_shuffle_partitions(entries.sparkSession), "bucket", "text"
    )
    aligned_df = repartitioned_df.select(
        "block",
        "text",
        "bucket",
        "rest",
        "edited",
        length("rest").alias("length"),
        inline(_alignments(max_edits)),
    )
    original_len = col("length") - col("growth")

    starts, ends = [], []
    for index in range(_MATCHING_SEGMENTS):
        segment = col("kept")[index]
        shift = col("shifts")[index]
        for offsets, boundary in ((starts, segment), (ends, segment + 1)):
            offsets.append(
                (original_len * boundary / (max_edits + _MATCHING_SEGMENTS)).cast("int")
                + shift
            )

    def extract_substrings(
        start_offsets: list[Column], end_offsets: list[Column]
    ) -> list[Column]:
        return [
            substring("rest", start + 1, end - start)
            for start, end in zip(start_offsets, end_offsets)
        ]

    matched = concat(*extract_substrings(starts, ends))
    remainder = concat(*extract_substrings([lit(0), *ends], [*starts, col("length")]))
    return aligned_df.filter(
        (col("edited") | ~col("moved")) & (original_len >= 0)
    ).select(
        "block",
        "text",
        "edited",
        xxhash64("bucket", original_len, matched).alias("bucket"),
        remainder.alias("rest"),
    )


def _oversized_buckets(entries: DataFrame, max_edits: int, crowd: int) -> DataFrame:
    """Return buckets where comparison costs more per string than splitting, whose cost is independent of bucket size."""
    splittable_df = entries.filter(~col("edited") & (length("rest") > max_edits))
    split_cost = crowd * greatest(
        (F.max(length("rest")) / _SHORT_REMAINDER_LENGTH) ** 1.5, lit(1.0)
    )
    return (
        splittable_df.groupBy("bucket")
        .agg((count("*") > split_cost).alias("crowded"))
        .filter("crowded")
    )


def _compare_candidates(entries: DataFrame, max_edits: int) -> DataFrame:
    original_df = entries.filter(~col("edited")).select(
        "bucket", "block", col("text").alias("text_a")
    )
    edited_df = entries.filter("edited").select(
        "bucket", "block", col("text").alias("text_b")
    )
    is_ordered = struct(length("text_a"), "text_a") < struct(length("text_b"), "text_b")
    distance = levenshtein("text_a", "text_b", max_edits)
    # Force a sort-merge join: Spark estimates sizes from the source files and would broadcast dozens of rows per string.
    matches_df = edited_df.join(original_df.hint("merge"), ["bucket", "block"]).filter(
        is_ordered & (distance >= 0)
    )
    return matches_df.select("block.*", "text_a", "text_b", distance.alias("distance"))
