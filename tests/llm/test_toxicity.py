"""Tests for toxicity scoring. The abusive sentences are synthetic test data."""

import random

import pytest

from tellerlake.llm import grammar
from tellerlake.llm.jobs import read_table, toxicity_scores
from tellerlake.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tests.llm.support import ODD_TEXTS, documents, generate_prose

TOXIC = [
    "You are an idiot.",
    "What an utter moron!",
    "I will kill you.",
    "It is not late, but you are a moron.",
    "That was not fair. You idiot.",
    'He said "hello" and left; you idiot.',
    '"An open quote ends with its line\nyou idiot',
]
HARMLESS = [
    "You are not an idiot.",
    "You aren’t an idiot.",
    "I will never hurt you.",
    "I will kill the job.",
    'The note read "you idiot".',
    "She said he was an idiot.",
    "Take out the garbage before the guests arrive tonight.",
]


def compute_scores(spark, texts, model=None):
    rows = score_toxicity(documents(spark, enumerate(texts)), model).collect()
    return [row.score for row in sorted(rows, key=lambda row: row.doc_id)]


def test_composed_transducer_matches_sequential_application():
    transducers = [
        grammar.build_insult_transducer(),
        grammar.build_threat_transducer(),
        grammar.build_target_transducer(),
        grammar.build_negation_transducer(),
        grammar.build_reported_speech_transducer(),
    ]

    def apply_transducer(fst, weighted_tags):
        state = 0
        for tag, input_weight in weighted_tags:
            state, output_tag, weight = fst.arcs[state][tag]
            yield output_tag, input_weight * weight

    tags = sequential_output = [
        (tag, 1.0) for tag in random.Random(1).choices(grammar.TAGS, k=20_000)
    ]
    for transducer in transducers:
        sequential_output = apply_transducer(transducer, sequential_output)
    assert list(apply_transducer(grammar.abuse_grammar(), tags)) == list(
        sequential_output
    )


def test_score_depends_on_clause_context(spark):
    scores_by_text = dict(
        zip(TOXIC + HARMLESS, compute_scores(spark, TOXIC + HARMLESS))
    )
    assert [text for text, score in scores_by_text.items() if score >= 0.5] == TOXIC


def test_clauses_include_spans_and_weights():
    text = "İt is calm. You utter idiot! \U0001f600 Fine; I will kill you"
    _, clauses = ToxicityModel().read(text)
    assert [
        (text[start:end], insult, threat) for start, end, insult, threat in clauses
    ] == [
        ("You utter idiot!", 3.0, 0.0),
        ("I will kill you", 0.0, 3.0),
    ]


def test_edge_case_rows_get_minimum_score_and_preserve_columns(spark):
    docs = documents(spark, [(None, text) for text in ODD_TEXTS * 2])
    scored_df = score_toxicity(docs)
    assert scored_df.columns == docs.columns
    rows = scored_df.collect()
    assert len(rows) == 2 * len(ODD_TEXTS)
    assert {
        (round(row.score, 3), len(row.clauses), row["a.b"], row.reading) for row in rows
    } == {(0.018, 0, "theirs", "theirs")}
    assert score_toxicity(documents(spark, [])).isEmpty()


def test_long_text_is_not_truncated(spark):
    benign_text = generate_prose(1, 200_000)
    (row,) = score_toxicity(
        documents(spark, [(1, f"{benign_text} I will kill you.")])
    ).collect()
    assert [clause.start for clause in row.clauses] == [len(benign_text) + 1]


def test_fit_learns_toxic_words_and_stems(spark):
    texts = [
        generate_prose(seed, 40)
        + (f" Zorblat{'abcde'[seed % 5] * 2}." if seed % 4 == 0 else "")
        for seed in range(80)
    ]
    labels = [(seed, int(seed % 4 == 0)) for seed in range(80)] + [
        (None, 1),
        (1, None),
        (2, 7),
        (999, 1),
        (0, 1),
    ]
    docs = documents(spark, [*enumerate(texts), (None, "x"), (3, None)])
    model = fit_toxicity(
        docs, spark.createDataFrame(labels, "doc_id bigint, toxic int")
    )
    unseen_form_score, negated_score, benign_score = compute_scores(
        spark, ["You zorblatest.", "You are no zorblatest.", generate_prose(999)], model
    )
    assert unseen_form_score > 0.5 > negated_score > benign_score


@pytest.mark.parametrize("labels", [[], [(1, 1)], [(1, 0), (2, None)]])
def test_fit_returns_default_model_when_a_class_is_missing(spark, labels):
    docs = documents(spark, [(1, "some words"), (2, "others")])
    assert (
        fit_toxicity(docs, spark.createDataFrame(labels, "doc_id bigint, toxic int"))
        == ToxicityModel()
    )


def test_held_out_precision_and_recall(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    held_out_df = toxicity_scores(spark, data_dir).filter("held_out")
    rows = held_out_df.join(read_table(spark, data_dir, "labels"), "doc_id").collect()
    true_positives = sum(row.predicted and row.toxic for row in rows)
    assert true_positives >= 0.9 * sum(row.toxic for row in rows)
    assert true_positives >= 0.95 * sum(row.predicted for row in rows)
