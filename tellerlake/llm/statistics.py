"""Counts that describe a text, from which its quality is judged. Built-in functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    concat,
    concat_ws,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    regexp_replace,
    rtrim,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    xxhash64,
)

from tellerlake.functions import ColumnOrName
from tellerlake.llm.expressions import WORD_PATTERN, bind, text_or_empty, words

REPEAT_WINDOW = 3
# Enough for any index into an array.
_START_BITS = 31

# The commonest function words of English, German, French and Spanish, one language to a line.
STOP_WORDS = """
    the of and to a in is that it was for on with as be by this are from have
    der die das und ist nicht mit von zu ein eine den auf sich für
    le la les de des et un une en du que dans pour sur avec est
    el los las y por con una es del se para
""".split()


def text_statistics(text: ColumnOrName) -> Column:
    """A struct of counts over the whole text, all 0 for a null or empty one.

    Fields:
        n_words, n_distinct_words, n_stop_words: Words as written; stop words are in lower case.
        n_letterless_words: Words without any letter.
        n_repeat_words: Words inside a run of three that occurs twice or more, its first time included.
        word_chars: Code points in words. Of them, ``n_non_letters`` are no letters, ``n_capitals``
            are upper-case letters, and ``n_symbols`` are one of ``#*$%&|<>``.
        n_lines: Lines that have a word. Of them, ``n_dup_lines`` equal an earlier line, and
            ``n_unfinished_lines`` don't end like a sentence.
    """
    text = text_or_empty(text)

    def counts(tokens: Column, lines: Column, unusual: Column) -> Column:
        fields = {
            "n_words": size(tokens),
            "n_distinct_words": size(array_distinct(tokens)),
            "n_stop_words": size(F.filter(tokens, lambda word: word.isin(STOP_WORDS))),
            "n_letterless_words": regexp_count(
                concat(lit(" "), text), lit(r"\s[^\s\p{L}]++(?!\S)")
            ),
            "n_repeat_words": _count_repeated_words(tokens),
            "word_chars": length(concat_ws("", tokens)),
            "n_non_letters": regexp_count(unusual, lit(r"[^\p{L}\s\p{M}]")),
            "n_capitals": regexp_count(unusual, lit(r"\p{Lu}")),
            "n_symbols": regexp_count(unusual, lit(r"[#*$%&|<>]")),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_unfinished_lines": size(
                F.filter(lines, lambda line: ~_ends_sentence(line))
            ),
        }
        return struct(
            *(count.cast("bigint").alias(name) for name, count in fields.items())
        )

    parts = struct(
        words(text).alias("tokens"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        # Prose is mostly these characters. Without them, the counts of all others have little left to read.
        regexp_replace(text, "[a-z ]+", "").alias("unusual"),
    )
    return bind(
        parts, lambda bound: counts(bound["tokens"], bound["lines"], bound["unusual"])
    )


def _ends_sentence(line: Column) -> Column:
    return substring(rtrim(line, lit(" \t\r")), -1, 1).isin(*'.!?"”»。')


def _count_repeated_words(tokens: Column) -> Column:
    """Sorting brings equal windows together, so a text of n words takes n log n steps.

    Numbers sort much faster than text. So the windows are first sorted as a hash above their start,
    and only those whose hash recurs are then compared by their words.
    """

    def window(start: Column) -> list[Column]:
        return [get(tokens, start + offset) for offset in range(REPEAT_WINDOW)]

    def spelled_out(hashed: Column) -> Column:
        start = hashed.bitwiseAND(2**_START_BITS - 1).cast("int")
        return struct(
            concat_ws(" ", *window(start)).alias("text"), start.alias("start")
        )

    firsts = F.slice(tokens, 1, greatest(size(tokens) - (REPEAT_WINDOW - 1), lit(0)))
    hashes = transform(
        firsts,
        lambda _, start: shiftleft(xxhash64(*window(start)), _START_BITS) + start,
    )
    suspects = _filter_to_duplicates(
        hashes, lambda hashed: shiftright(hashed, _START_BITS)
    )
    repeated = _filter_to_duplicates(
        transform(suspects, spelled_out), lambda each: each["text"]
    )
    covered = transform(
        repeated, lambda each: array(*(each["start"] + i for i in range(REPEAT_WINDOW)))
    )
    return size(array_distinct(flatten(covered)))


def _filter_to_duplicates(values: Column, key: Callable[[Column], Column]) -> Column:
    """The elements whose key, which must lead their sort order, is also another's."""

    def with_equal_neighbour(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda own, at: key(own).isin(
                *(key(get(ordered, at + side)) for side in (-1, 1))
            ),
        )

    return bind(sort_array(values), with_equal_neighbour)
