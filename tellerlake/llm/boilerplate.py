"""Line deduplication by per-site frequency, to remove boilerplate such as menus, footers and notices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    explode_outer,
    lit,
    regexp_replace,
    split,
    transform,
    xxhash64,
)

from tellerlake.functions import ColumnOrName, as_column
from tellerlake.llm.expressions import (
    ROW_COLUMN,
    WORD_PATTERN,
    bind,
    pack_columns,
    text_or_empty,
    unpack_columns,
)
from tellerlake.operators.skew import salted_join
from tellerlake.sources.folders import materialize

_NON_CONTENT_MARKUP = r"(?is)<(?:!--.*?(?:-->|\z)|(script|style)\b.*?(?:</\1\s*>|\z))"
# The HTML elements that start a new line.
_LINE_BREAKING_TAG = r"(?i)</?(?:article|aside|blockquote|br|dd|div|dt|footer|h[1-6]|header|hr|li|nav|p|pre|section|title|tr)\b[^<>]*>"
_ANY_TAG = r"<[/!A-Za-z][^<>]*>"


def html_to_text(html: ColumnOrName) -> Column:
    """Strip HTML markup and return the text with one line per block. Entities are not decoded."""
    with_newlines = regexp_replace(
        regexp_replace(as_column(html), _NON_CONTENT_MARKUP, ""),
        _LINE_BREAKING_TAG,
        "\n",
    )
    lines = split(regexp_replace(with_newlines, _ANY_TAG, ""), "\n")
    return array_join(F.filter(lines, lambda line: line.rlike(WORD_PATTERN)), "\n")


def remove_boilerplate(
    pages: DataFrame,
    site: ColumnOrName,
    *,
    max_ratio: float = 0.05,
    min_pages: int = 5,
    text_col: str = "text",
) -> DataFrame:
    """Remove lines that appear on more than ``max_ratio`` of a site's pages.

    Lines are split on ``\\n``, trimmed and compared by 64-bit hash. Only hashes are shuffled for
    the count. Pages are not shuffled as long as the boilerplate is small enough for Spark to
    broadcast; otherwise, large sites are salted.

    Every row counts as a page and is returned, including duplicates and rows without text. Null
    text stays null, and a page with only boilerplate becomes empty. Null sites are grouped together.
    Blank lines and lines at exactly ``max_ratio`` are always kept. Empty input gives empty output.

    Args:
        site: The page's host, or any other key that groups pages sharing a template.
        min_pages: Lines on fewer pages are kept, since every line has a high ratio on a tiny site.

    Returns:
        The input columns with the text cleaned, and ``n_lines_removed`` added or replaced.
    """
    if not 0 < max_ratio <= 1:
        raise ValueError(f"max_ratio must be above 0 and at most 1, not {max_ratio}")
    keyed_pages = pack_columns(pages, site=xxhash64(as_column(site)))
    text = col(ROW_COLUMN)[text_col]
    frequent_lines = _find_frequent_lines(
        keyed_pages.select("site", text.alias("text")), max_ratio, min_pages
    )
    # Each site's list is bounded by its mean lines per page / max_ratio, regardless of its page count.
    site_boilerplate = materialize(
        frequent_lines.groupBy("site").agg(collect_list("line").alias("boilerplate"))
    )

    def drop_boilerplate_lines(lines: Column) -> Column:
        matched_hashes = array_intersect(
            transform(lines, _line_hash), coalesce("boilerplate", array())
        )
        return bind(
            matched_hashes,
            lambda hashes: F.filter(
                lines, lambda line: ~array_contains(hashes, _line_hash(line))
            ),
        )

    with_lines = salted_join(
        keyed_pages, site_boilerplate, ["site"], "left"
    ).withColumn("lines", split(text, "\n"))
    cleaned = with_lines.withColumn("kept", bind(col("lines"), drop_boilerplate_lines))
    n_removed = coalesce(array_size("lines") - array_size("kept"), lit(0))
    return unpack_columns(
        cleaned, **{text_col: array_join("kept", "\n"), "n_lines_removed": n_removed}
    )


def _find_frequent_lines(
    pages: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    """Return the ``site`` and ``line`` hash of each boilerplate line. Both counts use map-side aggregation."""
    non_blank_lines = F.filter(
        split(text_or_empty("text"), "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    # Use explode_outer: with explode, Spark would compute the lines a second time to filter out empty arrays.
    occurrences = pages.select(
        "site",
        explode_outer(array_distinct(transform(non_blank_lines, _line_hash))).alias(
            "line"
        ),
    )
    line_counts = occurrences.groupBy("site", "line").agg(count("line").alias("pages"))
    candidates = line_counts.filter(col("pages") >= min_pages)
    site_totals = pages.groupBy("site").agg(count("*").alias("site_pages"))
    return (
        candidates.join(site_totals, "site")
        .filter(col("pages") / col("site_pages") > max_ratio)
        .select("site", "line")
    )


def _line_hash(line: Column) -> Column:
    return xxhash64(btrim(line, lit(" \t\r")))
