"""Tests for text statistics, weakly supervised rules and the discriminant classifier. All junk text is synthetic."""

import random
from collections import Counter

import numpy as np
import pytest

from tellerlake.llm.jobs import quality_scores, quality_verdicts, read_table
from tellerlake.llm.quality_classifier import Discriminant, classify_quality
from tellerlake.llm.quality_rules import BAD, LabelModel, apply_quality_rules
from tellerlake.llm.statistics import text_statistics
from tests.llm.support import ODD_TEXTS, documents, generate_prose, split_words


def generate_junk_text(seed):
    words = split_words(generate_prose(seed))
    return [" | ".join(words), "$$$ ".join(words), "!! ".join(words).upper()][seed % 3]


def expected_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    return {
        "n_words": len(words),
        "n_distinct_words": len(set(words)),
        "n_letterless_words": sum(not any(map(str.isalpha, word)) for word in words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                start + i
                for start, trigram in enumerate(trigrams)
                if trigram_counts[trigram] > 1
                for i in range(3)
            }
        ),
    }


def test_statistics_match_brute_force(spark):
    rng = random.Random(1)
    fragments = [
        "a ",
        "a ",
        "b ",
        "A\t",
        "é\n",
        "\n",
        "# ",
        "<|>",
        "\xa0",
        "\U0001f600 ",
        "\r\n",
        "1",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(300)]
    texts += [
        *ODD_TEXTS,
        "a a a",
        "a a a a",
        "x " * 100_000,
        generate_prose(1, 100_000),
    ]
    rows = (
        documents(spark, enumerate(texts))
        .select("doc_id", text_statistics("text"))
        .collect()
    )
    for doc_id, counts in rows:
        assert expected_counts(texts[doc_id]).items() <= counts.asDict().items()


def test_label_model_recovers_accuracies_without_labels():
    rng = np.random.default_rng(1)
    accuracy_on_good = np.array([0.95, 0.9, 0.8, 0.7, 0.55])
    accuracy_on_bad = np.array([0.7, 0.9, 0.85, 0.6, 0.55])
    is_good = rng.random((200_000, 1)) < 0.7
    is_correct = rng.random((200_000, 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct == is_good, 1, -1) * (rng.random((200_000, 5)) < 0.8)
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert [*model.accuracy_on_good, *model.accuracy_on_bad] == pytest.approx(
        [*accuracy_on_good, *accuracy_on_bad], abs=0.02
    )


def test_rules_reject_junk_but_tolerate_one_unreliable_negative_vote(spark):
    good_texts = [generate_prose(seed) for seed in range(100)]
    unpunctuated = [generate_prose(seed).replace(".", "") for seed in range(100, 130)]
    bad_texts = [generate_junk_text(seed) for seed in range(30)] + [
        generate_prose(1, 49),
        "round and round " * 40,
    ]
    result_df, _ = apply_quality_rules(
        documents(
            spark,
            enumerate([*good_texts, *unpunctuated, generate_prose(1, 50), *bad_texts]),
        )
    )
    rows = result_df.collect()
    assert {row.text for row in rows if not row.kept} == set(bad_texts)
    assert {row.text for row in rows if row.base_failed} == set(bad_texts[-2:])
    assert all(BAD in row.votes for row in rows if row.text in unpunctuated)


def test_rules_handle_edge_case_rows(spark):
    result_df, _ = apply_quality_rules(
        documents(spark, [(None, text) for text in [*ODD_TEXTS, generate_prose(1)] * 2])
    )
    rows = result_df.collect()
    assert Counter((row.kept, row.base_failed) for row in rows) == {
        (True, False): 2,
        (False, True): 2 * len(ODD_TEXTS),
    }
    assert {
        (row.counts, row["a.b"], 0 <= row.quality_probability <= 1) for row in rows
    } == {("theirs", "theirs", True)}
    empty_df, model = apply_quality_rules(documents(spark, []))
    assert empty_df.isEmpty() and model.good_share == 0.5


def test_rules_agree_with_unseen_labels(spark, sample_dir):
    labeled_df = quality_verdicts(spark, sample_dir).join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    )
    rows = labeled_df.filter("NOT base_failed").collect()
    assert sum(row.kept != bool(row.quality) for row in rows) <= 0.01 * len(rows)
    assert {row.kept for row in rows} == {True, False}


def test_scores_match_regularized_discriminant_formula(spark):
    rng = np.random.default_rng(1)
    feature_cols = ["x", "y", "z"]
    class_samples = [
        rng.normal(count / 90, size=(count, 3)) @ rng.normal(size=(3, 3))
        for count in (40, 90)
    ]
    rows = [
        (label, *point)
        for label, points in enumerate(class_samples)
        for point in points.tolist()
    ]
    training_df = spark.createDataFrame(rows, ["label", *feature_cols])
    actual = [
        score
        for (score,) in training_df.select(
            Discriminant.fit(training_df, feature_cols, 0.3, 0.1).score
        ).collect()
    ]

    class_covariances = [np.cov(points.T, bias=True) for points in class_samples]
    densities = []
    for points, covariance in zip(class_samples, class_covariances):
        blended_cov = (
            0.7 * covariance
            + 0.3 * (40 * class_covariances[0] + 90 * class_covariances[1]) / 130
        )
        shrunk_cov = 0.9 * blended_cov + 0.1 * np.trace(blended_cov) / 3 * np.eye(3)
        centered = np.vstack(class_samples) - points.mean(axis=0)
        mahalanobis_sq = (centered @ np.linalg.inv(shrunk_cov) * centered).sum(axis=1)
        densities.append(
            (len(points) + 1)
            * np.exp(-mahalanobis_sq / 2)
            / np.sqrt(np.linalg.det(shrunk_cov))
        )
    assert actual == pytest.approx(densities[1] / sum(densities), abs=1e-4)


def compute_scores(spark, rows, labels):
    scores_df, _ = classify_quality(
        documents(spark, rows),
        spark.createDataFrame(labels, "doc_id bigint, quality int"),
    )
    return scores_df.collect()


def test_classifier_handles_edge_case_rows_and_labels(spark):
    training_rows = [
        (seed, generate_junk_text(seed) if seed < 20 else generate_prose(seed))
        for seed in range(60)
    ]
    labels = [(seed, int(seed >= 20)) for seed in range(60)] + [
        (0, 0),
        (None, 1),
        (1, None),
        (2, 5),
        (9999, 1),
    ]
    unlabeled_rows = [
        (100, generate_junk_text(100)),
        (101, generate_prose(101)),
        (101, generate_prose(101)),
        (102, generate_prose(102, 100_000)),
    ]
    rows = compute_scores(
        spark,
        [*training_rows, *unlabeled_rows, *((None, text) for text in ODD_TEXTS)],
        labels,
    )
    assert len(rows) == 64 + len(ODD_TEXTS) and all(0 <= row.score <= 1 for row in rows)
    predictions = sorted(
        (row.doc_id, round(row.score)) for row in rows if row.doc_id in (100, 101)
    )
    assert predictions == [(100, 0), (101, 1), (101, 1)]


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(1, 1), (2, 1)], 0.75), ([(1, 0), (2, 1)], 0.5)]
)
def test_classifier_returns_prior_when_classes_are_indistinguishable(
    spark, labels, score
):
    assert [
        row.score for row in compute_scores(spark, [(1, "same"), (2, "same")], labels)
    ] == pytest.approx([score] * 2)


def test_classifier_handles_empty_input(spark):
    assert compute_scores(spark, [], [(1, 1)]) == []


def test_classifier_accuracy_on_held_out_data(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    rows = (
        quality_scores(spark, data_dir)
        .filter("held_out")
        .join(read_table(spark, data_dir, "labels"), "doc_id")
        .collect()
    )
    for label in (0, 1):
        assert (
            np.mean([row.predicted == label for row in rows if row.quality == label])
            >= 0.95
        )
