"""Mix sources to target weights by upsampling and downsampling their documents."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    explode_outer,
    floor,
    get,
    least,
    lit,
    sequence,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

from tellerlake.functions import ColumnOrName, as_column
from tellerlake.llm.expressions import null_safe_key, pack_columns, unpack_columns
from tellerlake.operators.ordered import SlicedWindow, preceding_sum
from tellerlake.operators.skew import salted_join
from tellerlake.sources.folders import materialize

# A transform that adds a ``weight`` column to a DataFrame with one row per ``source``.
Weights = Callable[[DataFrame], DataFrame]


def named_weights(weights: Mapping[str, float], default_weight: float = 0.0) -> Weights:
    """Assign weights by source name. Unlisted sources and the null source get ``default_weight``."""
    if min([default_weight, *weights.values()]) < 0:
        raise ValueError("weights must not be negative")

    def add_weights(sources: DataFrame) -> DataFrame:
        cases = (
            when(col("source") == name, float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn(
            "weight", coalesce(*cases, lit(float(default_weight)))
        )

    return add_weights


def cyclic_weights(cycle: Sequence[float]) -> Weights:
    """Assign weights round-robin to sources sorted in code point order, nulls last."""
    if not cycle or min(cycle) < 0:
        raise ValueError(
            "the cycle needs at least one weight, and none that is negative"
        )

    def add_weights(sources: DataFrame) -> DataFrame:
        flagged = sources.withColumn("unnamed", col("source").isNull())
        ranked = SlicedWindow(flagged, [], ["unnamed", "source"]).add(
            flagged, rank=preceding_sum(lit(1))
        )
        weight = get(
            lit([float(value) for value in cycle]),
            (col("rank") % len(cycle)).cast("int"),
        )
        return ranked.select(*sources.columns, weight.alias("weight"))

    return add_weights


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    size: ColumnOrName,
    *,
    budget_share: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 0,
    keep_omitted: bool = False,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Resample documents so that each source contributes tokens in proportion to its weight.

    A source's sampling rate is its target divided by its size. Each document is emitted
    ``floor(rate)`` times, plus once more if a hash of its id is below the fractional part of the
    rate. Documents are not shuffled as long as the sources table is small enough for Spark to broadcast.

    Null sources are grouped as one source. A null size is treated as 0, and a source of size 0 has
    target 0 and is omitted. Duplicate rows are counted and emitted separately; rows with the same id
    and size, including null ids, get the same sampling hash. Empty input returns an empty DataFrame.

    Args:
        size: The token count of each document.
        budget_share: The token budget of the mix, as a fraction of all input tokens.
        max_epochs: Caps each target at this multiple of its source's size. The excess is redistributed
            to the other sources by weight; if all are capped, the mix stays below its budget.
        keep_omitted: Also return each omitted document once, with a null ``copy_no``.

    Returns:
        The input columns, with ``size``, ``source_size``, ``target`` and ``copy_no`` (1-based)
        added or replaced.
    """
    if budget_share < 0 or max_epochs <= 0:
        raise ValueError(
            "budget_share must not be negative, and max_epochs must be positive"
        )
    n_tokens = coalesce(as_column(size).cast("bigint"), lit(0))
    packed = pack_columns(
        docs, id=col(id_col), key=null_safe_key(source_col), size=n_tokens
    )
    sources = packed.groupBy(col("key.value").alias("source")).agg(
        F.sum("size").alias("source_size")
    )
    targets = compute_source_targets(
        materialize(weights(materialize(sources))), budget_share, max_epochs
    )
    joined = salted_join(
        packed,
        targets.select(null_safe_key("source").alias("key"), "source_size", "target"),
        ["key"],
    )

    rate = least(
        coalesce(try_divide("target", "source_size"), lit(0.0)), lit(float(max_epochs))
    )
    sampling_hash = shiftrightunsigned(xxhash64(lit(seed), "id", "size"), 11) / float(
        2**53
    )
    n_copies = floor(rate) + (sampling_hash < rate - floor(rate)).cast("bigint")
    explode_fn = explode_outer if keep_omitted else explode
    mixed = joined.withColumn(
        "copy_no",
        explode_fn(when(n_copies > 0, sequence(lit(1), n_copies.cast("int")))),
    )
    return unpack_columns(
        mixed,
        **{name: col(name) for name in ("size", "source_size", "target", "copy_no")},
    )


def compute_source_targets(
    sources: DataFrame, budget_share: float, max_epochs: float
) -> DataFrame:
    """Add each source's ``target`` token count, computed from its ``source_size`` and ``weight``.

    Uses water-filling: every source gets the same number of tokens per unit of weight, up to its cap.
    That ratio increases until no more sources reach their cap. Each iteration collects a single scalar.
    """
    size = col("source_size")
    weight = col("weight")
    cap = size * float(max_epochs)
    tokens_per_weight = 0.0
    while True:
        is_capped = cap <= weight * tokens_per_weight
        remaining = F.sum(size) * float(budget_share) - F.sum(
            when(is_capped, size).otherwise(0)
        ) * float(max_epochs)
        (next_tokens_per_weight,) = sources.agg(
            try_divide(remaining, F.sum(when(~is_capped, weight)))
        ).first()
        if (
            next_tokens_per_weight is None
            or next_tokens_per_weight <= tokens_per_weight
        ):
            return sources.withColumn("target", least(cap, weight * tokens_per_weight))
        tokens_per_weight = next_tokens_per_weight
