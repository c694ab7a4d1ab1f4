"""Quality filtering by weak supervision.

Each rule votes for a document, against it, or abstains. How far a rule can be trusted is learned
without labels, from how the rules agree over the whole corpus: expectation-maximisation as in Dawid
and Skene, "Maximum Likelihood Estimation of Observer Error-Rates Using the EM Algorithm" (1979).
A document is then judged by its posterior probability of being good, so one unreliable rule cannot
reject it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, lit, struct, when

from tellerlake.llm.expressions import ROW_COLUMN, sigmoid, unpack_columns
from tellerlake.llm.statistics import text_statistics
from tellerlake.sources.folders import materialize

GOOD, ABSTAIN, BAD = 1, 0, -1

# One row is collected per pattern of votes, so at most 3 to this power.
MAX_RULES = 12

# Before seeing data, every rule is taken to be this accurate, with the weight of so many documents.
_PRIOR_ACCURACY, _PRIOR_DOCUMENTS = 0.8, 2.0
_MAX_ITERATIONS, _TOLERANCE = 500, 1e-9


@dataclass(frozen=True)
class Rule:
    """SQL conditions on the fields of ``text_statistics``. Where neither holds, the rule abstains."""

    name: str
    good: str
    bad: str

    @property
    def vote(self) -> Column:
        """``GOOD``, ``BAD`` or ``ABSTAIN``."""
        return when(expr(self.bad), BAD).when(expr(self.good), GOOD).otherwise(ABSTAIN)


RULES = (
    Rule("length", good="n_words >= 100", bad="n_words < 20"),
    Rule(
        "stop_words",
        good="n_stop_words > 0.1 * n_words",
        bad="n_words >= 30 AND n_stop_words < 0.04 * n_words",
    ),
    Rule("symbols", good="n_symbols < 0.02 * n_words", bad="n_symbols > 0.1 * n_words"),
    Rule(
        "real_words",
        good="n_letterless_words < 0.05 * n_words",
        bad="n_letterless_words > 0.2 * n_words",
    ),
    Rule(
        "letters",
        good="n_non_letters < 0.08 * word_chars",
        bad="n_non_letters > 0.25 * word_chars",
    ),
    Rule(
        "capitals",
        good="n_capitals < 0.1 * word_chars",
        bad="n_capitals > 0.4 * word_chars",
    ),
    Rule(
        "word_length",
        good="word_chars > 4 * n_words AND word_chars < 7 * n_words",
        bad="word_chars < 3 * n_words OR word_chars > 10 * n_words",
    ),
    Rule(
        "vocabulary",
        good="n_distinct_words > pow(n_words, 0.85)",
        bad="n_distinct_words < pow(n_words, 0.7)",
    ),
    Rule(
        "repeated_phrases",
        good="n_repeat_words < 0.15 * n_words",
        bad="n_repeat_words > 0.4 * n_words",
    ),
    Rule(
        "repeated_lines",
        good="n_lines > 2 AND n_dup_lines = 0",
        bad="n_dup_lines > 0.4 * n_lines",
    ),
    Rule(
        "sentences",
        good="n_unfinished_lines < 0.1 * n_lines",
        bad="n_unfinished_lines > 0.7 * n_lines",
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """The share of good documents, and how often each rule is right when it votes on a good or a bad one."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    @classmethod
    def fit(cls, patterns: np.ndarray, counts: np.ndarray) -> LabelModel:
        """Estimate the model from the distinct rows of votes and the number of documents that have each.

        The first guess is that any objection makes a document bad. Junk comes in kinds that each offend
        only a few rules, and from a majority vote the estimate would settle on just one of those kinds.
        """

        def accuracy(documents: np.ndarray, right_vote: int) -> np.ndarray:
            right = documents @ (patterns == right_vote)
            cast = documents @ (patterns != ABSTAIN)
            return (right + _PRIOR_ACCURACY * _PRIOR_DOCUMENTS) / (
                cast + _PRIOR_DOCUMENTS
            )

        posterior = (patterns != BAD).all(axis=1).astype(float)
        for _ in range(_MAX_ITERATIONS):
            good = counts * posterior
            model = cls(
                (good.sum() + 1) / (counts.sum() + 2),
                accuracy(good, GOOD),
                accuracy(counts - good, BAD),
            )
            previous = posterior
            posterior = model.posterior(patterns)
            if np.allclose(previous, posterior, rtol=0, atol=_TOLERANCE):
                break
        return model

    def posterior(self, patterns: np.ndarray) -> np.ndarray:
        """The probability of being good for each row of votes."""
        prior, in_favour, against = self._log_odds()
        return 1 / (
            1
            + np.exp(
                -(prior + (patterns == GOOD) @ in_favour + (patterns == BAD) @ against)
            )
        )

    def posterior_column(self, votes: Column) -> Column:
        """``posterior`` for an array column of votes."""
        prior, in_favour, against = self._log_odds()
        evidence = (
            when(votes[rule] == GOOD, float(up))
            .when(votes[rule] == BAD, float(down))
            .otherwise(0.0)
            for rule, (up, down) in enumerate(zip(in_favour, against))
        )
        return sigmoid(sum(evidence, lit(prior)))

    def _log_odds(self) -> tuple[float, np.ndarray, np.ndarray]:
        """The prior, and what each rule's two votes add. A rule worse than chance is ignored, never inverted."""
        in_favour = np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad))
        against = np.log((1 - self.accuracy_on_good) / self.accuracy_on_bad)
        return (
            float(np.log(self.good_share / (1 - self.good_share))),
            in_favour.clip(min=0),
            against.clip(max=0),
        )


def apply_quality_rules(
    docs: DataFrame,
    *,
    rules: Sequence[Rule] = RULES,
    min_probability: float = 0.5,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    carry: Sequence[str] = ("*",),
    text_col: str = "text",
) -> tuple[DataFrame, LabelModel]:
    """Let the rules vote on every document, learn their accuracies from all votes, and give verdicts.

    The texts are measured once, into shared storage, and only counts of vote patterns are shuffled.

    Every row gets a verdict from its whole text alone, so nulls elsewhere don't matter, and repeated
    rows each vote and get the same verdict. A null text counts as empty: all its counts are 0, and
    it fails the base test. A probability of exactly ``min_probability`` passes. An empty table gives
    an empty one, and the prior as its model.

    Args:
        min_words, max_repeat_percent: The base test, which no vote can overrule: enough words, and
            at most this share of them in repeated three-word windows.
        carry: The input columns to return. Leave the text out where it is not needed, so that it isn't stored.

    Returns:
        The fitted model, after the carried columns with these added or replaced: the fields of
        ``text_statistics``, ``votes`` in the order of the rules, ``quality_probability``,
        ``base_failed`` and ``kept``.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"there must be 1 to {MAX_RULES} rules, not {len(rules)}")
    measured = materialize(
        docs.select(
            struct(*carry).alias(ROW_COLUMN), text_statistics(text_col).alias("counts")
        )
    )
    voted = measured.select(ROW_COLUMN, "counts.*").withColumn(
        "votes", array(*(rule.vote for rule in rules))
    )

    tallies = sorted(voted.groupBy("votes").count().collect())
    patterns = np.array([votes for votes, _ in tallies]).reshape(-1, len(rules))
    model = LabelModel.fit(
        patterns, np.array([count for _, count in tallies], dtype=float)
    )

    probability = model.posterior_column(col("votes"))
    n_words = col("n_words")
    base_failed = (n_words < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * n_words
    )
    verdicts = unpack_columns(
        voted,
        **{name: col(name) for name in voted.drop(ROW_COLUMN).columns},
        quality_probability=probability,
        base_failed=base_failed,
        kept=~base_failed & (probability >= min_probability),
    )
    return verdicts, model
