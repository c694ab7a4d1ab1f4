"""Document fingerprinting with FracMinHash sketches.

A sketch holds every shingle hash below a fixed fraction of the hash range (Irber et al., 2022).
Unlike a fixed-size sketch, it grows with the text, and a given shingle is either always or never
sampled. Sketches can therefore be merged by union, and the fraction of a paragraph's sketch found
in the sketch of a book or corpus estimates the paragraph's containment in it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_size,
    array_union,
    coalesce,
    col,
    concat_ws,
    count,
    explode_outer,
    lit,
    lower,
    lpad,
    shiftrightunsigned,
    size,
    sort_array,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tellerlake.functions import ColumnOrName, as_column
from tellerlake.llm.expressions import bind, shingles, words
from tellerlake.operators.skew import salted_join
from tellerlake.sources.folders import materialize

# Hashes are reduced to 63 bits so that they compare and sort as non-negative integers.
_MAX_HASH = 2**63 - 1


@dataclass(frozen=True)
class Sketcher:
    """Builds sketches that sample one in ``scale`` shingles. Sketches are comparable only if parameters match."""

    scale: int = 8
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if self.scale < 1 or self.shingle_words < 1:
            raise ValueError("scale and shingle_words must be at least 1")

    def sketch(self, text: ColumnOrName) -> Column:
        """Return the sorted, distinct sampled shingle hashes of the full text, ignoring case and spacing.

        The sketch depends only on the text, so identical texts and duplicate rows have identical
        sketches. A text shorter than ``shingle_words`` is treated as one shingle. The sketch is
        never null, but it is empty for null or blank text and often for very short text.
        """

        def build_shingles(tokens: Column) -> Column:
            is_short = size(tokens).between(1, self.shingle_words - 1)
            return when(is_short, array(concat_ws(" ", tokens))).otherwise(
                shingles(tokens, self.shingle_words)
            )

        hashes = transform(
            bind(words(lower(as_column(text))), build_shingles),
            lambda shingle: shiftrightunsigned(xxhash64(shingle), 1),
        )
        return sort_array(array_distinct(self.thin(hashes)))

    def thin(self, sketch: ColumnOrName) -> Column:
        """Downsample a sketch from a smaller scale to this one, without needing the original text."""
        return F.filter(sketch, lambda value: value <= _MAX_HASH // self.scale)


def merge(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the sorted union of two sketches."""
    return sort_array(array_union(left, right))


def containment(query: ColumnOrName, reference: ColumnOrName) -> Column:
    """Estimate the fraction of ``query``'s shingles that also occur in ``reference``, from 0 to 1.

    An empty ``query`` returns 1 if ``reference`` is also empty, since the sketches are then equal,
    and 0 otherwise. Returns null if either sketch is null.
    """
    ratio = try_divide(array_size(array_intersect(query, reference)), array_size(query))
    return coalesce(ratio, (as_column(query) == as_column(reference)).cast("double"))


def sketch_to_hex(sketch: ColumnOrName) -> Column:
    """Encode a sketch as a string with 16 lowercase hex digits per hash."""
    return lower(
        array_join(transform(sketch, lambda value: lpad(F.hex(value), 16, "0")), "")
    )


def estimate_corpus_containment(
    docs: DataFrame,
    corpus: DataFrame,
    sketcher: Sketcher = Sketcher(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Estimate how much of each document occurs anywhere in a corpus, e.g. to detect benchmark contamination.

    The corpus sketches are merged into a table with one row per hash, so the merged sketch stays
    distributed. Hashes shared by many documents are salted to avoid join skew.

    Rows with the same id, including a null id, are merged into one document. Other columns are ignored.
    Empty ``docs`` returns no rows, and an empty corpus gives a containment of 0.

    Returns:
        One row per id, with the sketch size ``n_hashes`` and ``containment``, which is 0 for an empty sketch.
    """
    hashes = explode_outer(sketcher.sketch(text_col)).alias("hash")
    doc_hashes = materialize(docs.select(col(id_col).alias("id"), hashes).distinct())
    corpus_hashes = corpus.select(hashes).distinct().withColumn("found", lit(True))
    ratio = coalesce(try_divide(count("found"), count("hash")), lit(0.0))
    joined = salted_join(doc_hashes, corpus_hashes, ["hash"], "left")
    return joined.groupBy(col("id").alias(id_col)).agg(
        count("hash").alias("n_hashes"), ratio.alias("containment")
    )
