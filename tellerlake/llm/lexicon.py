"""Lexicon for the abuse grammar: a small seed list plus toxic terms learned from labelled texts."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    concat,
    count,
    count_if,
    desc,
    explode_outer,
    flatten,
    lit,
    lower,
    regexp_extract_all,
    replace,
    sqrt,
    transform,
    when,
)

from tellerlake.llm.grammar import (
    CLAUSE_END,
    CONTRAST,
    HARM,
    INTENSIFIER,
    INTENT,
    LINE_END,
    NEGATION,
    PERSON,
    QUOTE,
    REPORT,
    RUDE,
)

# A token is a sequence of letters with an optional inner apostrophe, or punctuation used by the grammar.
TOKEN_PATTERN = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?|[.!?;\n\"“”„«»]")
# The word part of TOKEN_PATTERN in Spark's regex syntax.
_WORD_PATTERN = r"\p{L}+(?:'\p{L}+)?"

# A stem matches any longer word with that prefix, which covers unseen inflections and compounds.
STEM_LENGTHS = (7, 6, 5)
_STEM_MARK = "*"

# Seed words with their tag and weight. Offensive words that also have benign uses get a lower weight.
_SEED_WORDS = (
    (
        RUDE,
        1.0,
        "asshole bastard bitch cretin dumbass idiot idiots imbecile jackass moron morons scum scumbag",
    ),
    (
        RUDE,
        0.4,
        "disgusting dumb filthy fool freak garbage jerk loser pathetic stupid ugly useless vermin worthless",
    ),
    (INTENSIFIER, 1.0, "absolute bloody complete damn fucking total utter"),
    (HARM, 1.0, "behead kill lynch murder rape shoot stab strangle torture"),
    (HARM, 0.4, "beat burn destroy hurt punch"),
    (INTENT, 1.0, "going gonna i'll shall should wanna want we'll will"),
    (
        PERSON,
        1.0,
        "he's her him she's them they're you you're your yourself yourselves",
    ),
    (
        NEGATION,
        1.0,
        "ain't aren't can't didn't doesn't don't isn't never no nobody not wasn't won't wouldn't",
    ),
    (CONTRAST, 1.0, "although but however yet"),
    (
        REPORT,
        1.0,
        "alleged called claimed quoted reported said says shouted testified wrote",
    ),
    (QUOTE, 1.0, '" “ ” „ « »'),
    (CLAUSE_END, 1.0, ". ! ? ;"),
    (LINE_END, 1.0, "\n"),
)

# Thresholds for a learned term: the number and fraction of toxic texts that contain it, and its weight.
_MIN_TEXTS = 3
_MIN_SHARE = 0.005
_MIN_WEIGHT = 0.3
_WILSON_Z_SCORE = 2.0


@dataclass(frozen=True)
class Lexicon:
    """Maps lowercase words and stems to their tag and weight."""

    words: Mapping[str, tuple[str, float]]
    stems: Mapping[str, tuple[str, float]] = field(default_factory=dict)

    def entries(self, tokens: Iterable[str]) -> dict[str, tuple[str, float]]:
        """Look up lowercase tokens, omitting unknown ones. Prefer an exact match, then the longest matching stem."""
        distinct_tokens = set(tokens)
        matches = {}
        for length in sorted(STEM_LENGTHS) if self.stems else ():
            stem_matches = (
                token
                for token in distinct_tokens
                if len(token) > length and token[:length] in self.stems
            )
            matches |= {token: self.stems[token[:length]] for token in stem_matches}
        return matches | {
            token: self.words[token] for token in self.words.keys() & distinct_tokens
        }


SEED_LEXICON = Lexicon(
    {
        word: (tag, weight)
        for tag, weight, words in _SEED_WORDS
        for word in words.split(" ")
    }
)


def fit_lexicon(
    examples: DataFrame, max_terms: int, seed_lexicon: Lexicon = SEED_LEXICON
) -> Lexicon:
    """Extend the seed lexicon with words and stems from ``text`` that predict a ``label`` of 1.

    A term's weight measures how far the toxicity rate of texts containing it exceeds the base rate,
    on a scale from 0 to 1, using the lower bound of the Wilson confidence interval. Seed words keep
    their grammar tag, and their weight never decreases. The top ``max_terms`` terms by weight are kept.
    """
    n_texts, n_toxic = examples.agg(count("*"), count_if(col("label") == 1)).first()
    if n_toxic in (0, n_texts):
        return seed_lexicon
    base_rate = n_toxic / n_texts
    by_term = examples.select(
        explode_outer(_extract_terms(col("text"))).alias("term"), "label"
    ).groupBy("term")
    weight = (_wilson_lower_bound(F.sum("label"), count("*")) - base_rate) / (
        1 - base_rate
    )
    terms = by_term.agg(
        weight.alias("weight"),
        count(when(col("label") == 1, col("term"))).alias("toxic"),
    )
    eligible = terms.filter(
        (col("toxic") >= max(_MIN_TEXTS, _MIN_SHARE * n_toxic))
        & (col("weight") >= _MIN_WEIGHT)
    )

    words = dict(seed_lexicon.words)
    stems = dict(seed_lexicon.stems)
    for term, learned_weight, _ in (
        eligible.orderBy(desc("weight"), "term").limit(max_terms).collect()
    ):
        entries, key = (
            (stems, term[:-1]) if term.endswith(_STEM_MARK) else (words, term)
        )
        tag, seed_weight = entries.get(key, (RUDE, 0.0))
        entries[key] = (tag, max(seed_weight, learned_weight))
    return Lexicon(words, stems)


def _extract_terms(text: Column) -> Column:
    """Return the distinct words and stems of a text, with stems suffixed by ``_STEM_MARK``."""
    words = regexp_extract_all(
        replace(lower(text), lit("’"), lit("'")), lit(_WORD_PATTERN), 0
    )

    def with_stems(word: Column) -> Column:
        stems = (
            when(F.length(word) > n, concat(word.substr(1, n), lit(_STEM_MARK)))
            for n in STEM_LENGTHS
        )
        return array(word, *stems)

    return array_compact(
        array_distinct(flatten(transform(array_distinct(words), with_stems)))
    )


def _wilson_lower_bound(successes: Column, trials: Column) -> Column:
    z = _WILSON_Z_SCORE
    return (
        successes
        + z * z / 2
        - z * sqrt(successes * (1 - successes / trials) + z * z / 4)
    ) / (trials + z * z)
