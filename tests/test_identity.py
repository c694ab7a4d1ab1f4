"""Tests for near-duplicate matching (against brute force) and connected components. All names are synthetic."""

import random
from collections import Counter
from datetime import date
from itertools import combinations

import pytest

from tellerlake.identity.jobs import duplicate_customer_pairs
from tellerlake.operators.components import connected_components
from tellerlake.operators.similarity import find_similar_pairs
from tellerlake.sources.feeds import Feeds
from tests.support import row_multiset, executed_steps, make_df, write_feeds


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


def pairs_by_brute_force(customers_df):
    blocks_by_dob = {}
    for row in customers_df.collect():
        first_name, last_name = (
            (name or "").strip(" ") for name in (row.first_name, row.last_name)
        )
        if (
            row.customer_id is not None
            and first_name
            and last_name
            and row.date_of_birth not in (None, date(1900, 1, 1))
        ):
            blocks_by_dob.setdefault(row.date_of_birth, set()).add(
                (row.customer_id, f"{first_name} {last_name}".lower())
            )
    min_distances = {}
    for block in blocks_by_dob.values():
        for (id_a, name_a), (id_b, name_b) in combinations(sorted(block), 2):
            min_distances[id_a, id_b] = min(
                edit_distance(name_a, name_b), min_distances.get((id_a, id_b), 3)
            )
    return Counter(
        (*ids, distance)
        for ids, distance in min_distances.items()
        if distance <= 2 and ids[0] != ids[1]
    )


def test_duplicate_pairs_match_brute_force_on_sample_feeds(spark, sample_dir):
    expected = pairs_by_brute_force(Feeds(spark, sample_dir).customers)
    assert (
        expected
        and row_multiset(duplicate_customer_pairs(spark, sample_dir)) == expected
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_duplicate_pairs_match_brute_force_on_edge_case_feeds(spark, awkward_dir):
    expected = pairs_by_brute_force(Feeds(spark, awkward_dir).customers)
    assert (
        expected
        and row_multiset(duplicate_customer_pairs(spark, awkward_dir)) == expected
    )


def test_customers_and_signatures_are_not_broadcast_for_small_inputs(spark, tmp_path):
    names = {1: "Ana", 2: "ANA", 3: "Anna", 4: "Benjamin"}
    customers = [
        (customer_id, name, "Reyes", None, None, None, "1990-01-01", None)
        for customer_id, name in names.items()
    ]
    with executed_steps(spark) as plan_nodes:
        pairs = row_multiset(
            duplicate_customer_pairs(
                spark, write_feeds(tmp_path, customer_raw=customers)
            )
        )
    assert pairs == Counter([(1, 2, 0), (1, 3, 1), (2, 3, 1)])
    assert plan_nodes and not [
        node for node in plan_nodes if node.startswith("Broadcast")
    ]


@pytest.mark.parametrize(
    ("max_edits", "crowd"), [(1, 1000), (2, 1000), (3, 1000), (2, 12)]
)
def test_finds_all_pairs_within_edit_distance(spark, max_edits, crowd):
    rng = random.Random(max_edits)
    texts = {
        "".join(rng.choices("ab\U0001d49c", k=rng.randrange(9))) for _ in range(150)
    }
    texts |= {
        "".join(rng.choices("abc", k=rng.randrange(2, 6))) + " de la cruz"
        for _ in range(100)
    }
    df = make_df(
        spark,
        "block int, text string",
        [(1, text) for text in texts] + [(2, "a de la cruz")],
    )
    actual = find_similar_pairs(df, ["block"], "text", max_edits, crowd).collect()
    distances = (
        (*pair, edit_distance(*pair)) for pair in combinations(sorted(texts), 2)
    )
    assert sorted((*sorted(row[1:3]), row.distance) for row in actual) == [
        pair for pair in distances if pair[2] <= max_edits
    ]


def test_finds_pairs_in_oversized_block_with_long_repetitive_surname(spark):
    rng = random.Random(1)
    first_names = {"".join(rng.choices("abcdef", k=6)) for _ in range(300)}
    df = make_df(
        spark, "block int, text string", [(1, name + "x" * 200) for name in first_names]
    )
    actual = find_similar_pairs(df, ["block"], "text", max_edits=2, crowd=5).collect()
    expected = [
        pair
        for pair in combinations(sorted(first_names), 2)
        if edit_distance(*pair) <= 2
    ]
    assert sorted((row.text_a[:6], row.text_b[:6]) for row in actual) == expected


@pytest.mark.usefixtures("as_on_a_cluster")
def test_connected_components_handles_chain_star_reciprocal_edges_and_self_loop(spark):
    chain = random.Random(1).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((2000, leaf) for leaf in range(1000, 1300)),
        (-5, 5000),
        (5000, -5),
        (6000, 6000),
    ]
    labels = dict(
        connected_components(
            make_df(spark, "a bigint, b bigint", edges), "a", "b"
        ).collect()
    )
    assert labels == dict.fromkeys(range(1, 300), 0) | dict.fromkeys(
        [*range(1001, 1300), 2000], 1000
    ) | {5000: -5}
