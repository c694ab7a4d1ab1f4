"""Toxicity scoring based on clauses matched by a weighted finite-state grammar."""

from __future__ import annotations

from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    broadcast,
    col,
    lit,
    log1p,
    make_valid_utf8,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from tellerlake.functions import ColumnOrName
from tellerlake.llm.expressions import (
    pack_columns,
    sigmoid,
    text_or_empty,
    unpack_columns,
)
from tellerlake.llm.grammar import (
    END_TAGS,
    HARM,
    INSULT,
    PLAIN,
    RUDE,
    THREAT,
    Transducer,
    abuse_grammar,
)
from tellerlake.llm.lexicon import SEED_LEXICON, TOKEN_PATTERN, Lexicon, fit_lexicon
from tellerlake.sources.folders import materialize

_CLAUSE_TYPE = pa.struct(
    [
        ("start", pa.int32()),
        ("end", pa.int32()),
        (INSULT, pa.float64()),
        (THREAT, pa.float64()),
    ]
)
_ANALYSIS_TYPE = pa.struct(
    [("n_tokens", pa.int32()), ("clauses", pa.list_(_CLAUSE_TYPE))]
)

# The intercept (log odds with no matches), then the weights of the two match features from _extract_features.
_PRIOR_COEFFICIENTS = (-4.0, 2.5, 2.0)
_MAX_FITTING_STEPS = 2000


@dataclass(frozen=True)
class ToxicityModel:
    """A tagging lexicon, a grammar over its tags, and logistic regression weights. The default needs no training."""

    lexicon: Lexicon = SEED_LEXICON
    grammar: Transducer = field(default_factory=abuse_grammar)
    coefficients: tuple[float, ...] = _PRIOR_COEFFICIENTS

    def read(self, text: str) -> tuple[int, list[tuple[int, int, float, float]]]:
        """Return the token count and, for each matched clause, its span and its insult and threat weights."""
        # The dotted capital I is the only letter that gets longer when lowercased, which would shift the spans.
        text = text.replace("İ", "i").replace("’", "'").lower()
        tokens = TOKEN_PATTERN.findall(text)
        entries = self.lexicon.entries(tokens)
        if not any(tag in (RUDE, HARM) for tag, _ in entries.values()):
            return len(tokens), []

        clauses, state, start, weights = [], 0, None, {}
        for position, token in enumerate(TOKEN_PATTERN.finditer(text), start=1):
            tag, word_weight = entries.get(token[0], (PLAIN, 1.0))
            state, output_label, arc_weight = self.grammar.arcs[state][tag]
            start = token.start() if start is None else start
            if tag in (RUDE, HARM):
                severity = word_weight
            if output_label in (INSULT, THREAT):
                weights[output_label] = (
                    weights.get(output_label, 0.0) + severity * arc_weight
                )
            if tag in END_TAGS or position == len(tokens):
                if weights:
                    clauses.append(
                        (
                            start,
                            token.end(),
                            weights.get(INSULT, 0.0),
                            weights.get(THREAT, 0.0),
                        )
                    )
                start, weights = None, {}
        return len(tokens), clauses


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 20_000,
    max_terms: int = 20_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Fit a corpus-specific lexicon of offensive terms and a logistic regression on the matched clauses.

    Rows with a null id, a null text or a label other than 0 or 1 are ignored. Identical texts are
    deduplicated into one example, which is toxic if any of its labels is 1. The default model is
    returned unless both classes are present.

    Args:
        labels: The training ids and labels: 1 for toxic, 0 for clean.
        max_examples: The maximum number of labels to use, sampled by a hash of the id. This bounds
            the amount of data that is broadcast and collected.
        max_terms: The maximum number of words and stems to learn.
    """
    labels_df = labels.select(
        col(id_col).alias("id"), col(label_col).cast("int").alias("label")
    )
    valid_df = labels_df.where(col("id").isNotNull() & col("label").isin(0, 1))
    sample_df = valid_df.orderBy(xxhash64("id"), "id", "label").limit(max_examples)
    texts = docs.select(col(id_col).alias("id"), col(text_col).alias("text")).dropna()
    examples = materialize(
        texts.join(broadcast(sample_df), "id")
        .groupBy("text")
        .agg(F.max("label").alias("label"))
    )

    model = ToxicityModel(fit_lexicon(examples, max_terms))
    analyzed_df = examples.select(
        "label", _analyze_text("text", model).alias("reading")
    )
    rows = np.array(
        sorted(
            analyzed_df.select("label", *_extract_features(col("reading"))).collect()
        ),
        dtype=float,
    )
    if len({row[0] for row in rows}) < 2:
        return model
    return replace(model, coefficients=_fit_logistic(rows[:, 1:], rows[:, 0]))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel | None = None, text_col: str = "text"
) -> DataFrame:
    """Score each full text for toxicity from 0 to 1 and report the matched clauses. No shuffle is required.

    The score depends only on the text, so duplicate rows get the same score and nulls in other columns
    have no effect. A null or empty text gets the model's minimum score, like any text with no matches.
    Empty input produces empty output.

    Returns:
        The input columns, with ``score`` and ``clauses`` added or replaced. Each clause has ``start``
        and ``end`` as 0-based code point offsets, and the weights of its ``insult`` and ``threat`` matches.
    """
    model = model or ToxicityModel()
    analysis = col("reading")
    log_odds = sum(
        feature * weight
        for feature, weight in zip(_extract_features(analysis), model.coefficients)
    )
    return unpack_columns(
        pack_columns(docs, reading=_analyze_text(text_col, model)),
        score=sigmoid(log_odds),
        clauses=analysis["clauses"],
    )


def _analyze_text(text: ColumnOrName, model: ToxicityModel) -> Column:
    @arrow_udf(from_arrow_type(_ANALYSIS_TYPE))
    def analyze_udf(texts: pa.Array) -> pa.Array:
        return pa.array([model.read(value.as_py()) for value in texts], _ANALYSIS_TYPE)

    return analyze_udf(make_valid_utf8(text_or_empty(text)))


def _extract_features(analysis: Column) -> list[Column]:
    """Return the intercept term and two log-scaled features: total clause weight and weight per 100 tokens."""
    total = aggregate(
        analysis["clauses"],
        lit(0.0),
        lambda acc, clause: acc + clause[INSULT] + clause[THREAT],
    )
    return [lit(1.0), log1p(total), log1p(100 * total / (analysis["n_tokens"] + 20))]


def _fit_logistic(features: np.ndarray, labels: np.ndarray) -> tuple[float, ...]:
    """Fit a logistic regression with a unit-variance Gaussian prior by coordinate descent.

    Feature weights are constrained to be non-negative, so more matches never lower a score. Each
    update is the gradient divided by an upper bound on the curvature, so no step overshoots.
    """
    prior = np.array(_PRIOR_COEFFICIENTS)
    coefficients = prior.copy()
    curvature = (features**2).sum(axis=0) / 4 + 1
    for _ in range(_MAX_FITTING_STEPS):
        previous = coefficients.copy()
        for i, lower_bound in enumerate((-np.inf, 0.0, 0.0)):
            residuals = labels - 1 / (1 + np.exp(-features @ coefficients))
            gradient = residuals @ features[:, i] + prior[i] - coefficients[i]
            coefficients[i] = max(
                lower_bound, coefficients[i] + gradient / curvature[i]
            )
        if np.abs(coefficients - previous).max() < 1e-4:
            break
    return tuple(coefficients.tolist())
