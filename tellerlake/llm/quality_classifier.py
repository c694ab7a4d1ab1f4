"""A quality classifier: regularised quadratic discriminant analysis over document statistics.

Good prose is a tight cluster of statistics, and junk scatters around it in every direction. A
linear model cannot enclose a cluster; one Gaussian per class can. The covariances are shrunk as in
Friedman, "Regularized Discriminant Analysis" (1989).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit

from tellerlake.llm.expressions import sigmoid
from tellerlake.llm.statistics import text_statistics
from tellerlake.sources.folders import materialize

# Logs of sizes and square roots of shares, which are nearer to normal than the counts. The constants
# are a few words' worth of ordinary prose, so that the shares of a tiny text don't look extreme.
FEATURES = {
    "length": "ln(n_words + 20)",
    "word_length": "ln((word_chars + 100) / (n_words + 20))",
    "vocabulary": "ln((n_distinct_words + 20) / (n_words + 20))",
    "stop_words": "sqrt((n_stop_words + 5) / (n_words + 20))",
    "letterless_words": "sqrt(n_letterless_words / (n_words + 20) + 0.01)",
    "repeat_words": "sqrt(n_repeat_words / (n_words + 20) + 0.01)",
    "non_letters": "sqrt(n_non_letters / (word_chars + 100) + 0.01)",
    "capitals": "sqrt(n_capitals / (word_chars + 100) + 0.01)",
    "symbols": "sqrt(n_symbols / (word_chars + 100) + 0.01)",
    "dup_lines": "sqrt(n_dup_lines / (n_lines + 2) + 0.01)",
    "unfinished_lines": "sqrt(n_unfinished_lines / (n_lines + 2) + 0.01)",
}

# Added to every variance, so that a feature that never varies still has a Cholesky factor.
_MIN_VARIANCE = 1e-6


@dataclass(frozen=True)
class Moments:
    """The number of a class's rows, their sum, and the sum of their outer products."""

    count: int
    total: np.ndarray
    products: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        """The class's centre."""
        return self.total / self.count

    @property
    def scatter(self) -> np.ndarray:
        """The sum of the outer products around the centre."""
        return self.products - np.outer(self.total, self.mean)


@dataclass(frozen=True)
class Gaussian:
    """A class's density, with the lower Cholesky factor of its covariance computed once at fitting."""

    mean: np.ndarray
    cholesky: np.ndarray

    def log_density(self, features: list[Column]) -> Column:
        """Up to a constant: minus half the squared Mahalanobis distance and half the log determinant."""
        whitening = np.linalg.inv(self.cholesky)
        whitened = (
            sum(
                (x * float(weight) for x, weight in zip(features[: axis + 1], row)),
                lit(-float(row @ self.mean)),
            )
            for axis, row in enumerate(whitening)
        )
        return -0.5 * sum(F.pow(each, 2) for each in whitened) - float(
            np.log(np.diag(self.cholesky)).sum()
        )


@dataclass(frozen=True)
class Discriminant:
    """A fitted classifier. ``classes`` are the densities of labels 0 and 1; none if a label had no example."""

    features: list[str]
    prior_log_odds: float
    classes: tuple[Gaussian, ...]

    @classmethod
    def fit(
        cls, examples: DataFrame, features: list[str], pooling: float, shrinkage: float
    ) -> Discriminant:
        """Fit on all rows whose ``label`` is 0 or 1, with one aggregate that returns a row per class.

        Args:
            pooling: How far each class's covariance moves toward the pooled one, from 0 to 1.
            shrinkage: How far it then moves toward a sphere of the same total variance, from 0 to 1.
        """
        if not (0 <= pooling <= 1 and 0 <= shrinkage <= 1):
            raise ValueError("pooling and shrinkage must lie between 0 and 1")
        moments = _compute_class_moments(examples, features)
        bad, good = (
            moments[label].count if label in moments else 0 for label in (0, 1)
        )
        prior_log_odds = float(np.log((good + 1) / (bad + 1)))
        if not (bad and good):
            return cls(features, prior_log_odds, ())
        pooled = (moments[0].scatter + moments[1].scatter) / (bad + good)

        def density(own: Moments) -> Gaussian:
            blended = (1 - pooling) * own.scatter / own.count + pooling * pooled
            sphere = np.eye(len(features)) * (
                shrinkage * np.diag(blended).mean() + _MIN_VARIANCE
            )
            return Gaussian(
                own.mean, np.linalg.cholesky((1 - shrinkage) * blended + sphere)
            )

        return cls(features, prior_log_odds, (density(moments[0]), density(moments[1])))

    @property
    def score(self) -> Column:
        """The probability of label 1, as plain arithmetic on the feature columns."""
        log_odds = lit(self.prior_log_odds)
        if self.classes:
            bad, good = (
                each.log_density([col(name) for name in self.features])
                for each in self.classes
            )
            log_odds += good - bad
        return sigmoid(log_odds)


def extract_document_features(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Each document's ``id`` and ``FEATURES``. The texts are measured once, into shared storage."""
    measured = materialize(
        docs.select(col(id_col).alias("id"), text_statistics(text_col).alias("counts"))
    )
    return measured.select("id", "counts.*").select(
        "id", *(expr(sql).alias(name) for name, sql in FEATURES.items())
    )


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    pooling: float = 0.2,
    shrinkage: float = 0.02,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> tuple[DataFrame, Discriminant]:
    """Learn from all labelled documents what good ones look like, and score every document.

    A score depends on the whole text and nothing else; a null text is scored as an empty one.
    Every input row is returned, also repeated ones and those without an id, and other columns are
    ignored. Labels other than 0 and 1, or without a document, teach nothing. A repeated label counts
    once, and a document with both labels counts for both. If a class has no example, all scores are
    the smoothed share of label 1, which is 0.5 without any label. An empty table gives an empty one.

    Args:
        labels: The ids and labels to learn from: 1 for good, 0 for bad.
        pooling, shrinkage: See ``Discriminant.fit``.

    Returns:
        The id and ``score`` of each document, and the model, which can score ``document_features`` of other data.
    """
    features = extract_document_features(docs, id_col, text_col)
    known = (
        labels.select(
            col(id_col).alias("id"), col(label_col).cast("int").alias("label")
        )
        .dropna()
        .distinct()
    )
    model = Discriminant.fit(
        features.join(known, "id"), list(FEATURES), pooling, shrinkage
    )
    return features.select(col("id").alias(id_col), model.score.alias("score")), model


def _compute_class_moments(
    examples: DataFrame, features: list[str]
) -> dict[int, Moments]:
    upper = np.triu_indices(len(features))
    sums = (
        examples.filter(col("label").isin(0, 1))
        .groupBy("label")
        .agg(
            F.count("*"),
            array(*(F.sum(name) for name in features)),
            array(
                *(F.sum(col(features[i]) * col(features[j])) for i, j in zip(*upper))
            ),
        )
    )
    moments = {}
    for label, count, total, upper_products in sums.collect():
        products = np.zeros((len(features), len(features)))
        products[upper] = products.T[upper] = upper_products
        moments[label] = Moments(count, np.array(total), products)
    return moments
