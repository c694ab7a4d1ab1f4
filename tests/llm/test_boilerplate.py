"""Tests for boilerplate removal based on per-site line frequency."""

import random
from collections import Counter

import pytest

from tellerlake.llm.boilerplate import html_to_text, remove_boilerplate
from tellerlake.llm.jobs import pages_without_boilerplate, read_table
from tellerlake.llm.urls import url_host
from tests.llm.support import ODD_TEXTS, documents, split_words
from tests.support import row_multiset, get_physical_plan

SCHEMA = "doc_id bigint, host string, text string"


def expected_cleaned_rows(rows, max_ratio, min_pages):
    pages_per_host = Counter(host for _, host, _ in rows)
    pages_per_line = Counter(
        (host, line)
        for _, host, text in rows
        for line in {raw.strip(" \t\r") for raw in (text or "").split("\n")}
    )

    def should_keep(host, line):
        count = pages_per_line[host, line.strip(" \t\r")]
        return (
            not split_words(line)
            or count < min_pages
            or count / pages_per_host[host] <= max_ratio
        )

    for doc_id, host, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [line for line in lines if should_keep(host, line)]
        yield doc_id, host, text and "\n".join(retained_lines), len(lines) - len(
            retained_lines
        )


def run_boilerplate_removal(spark, rows, **options):
    result_df = remove_boilerplate(documents(spark, rows, SCHEMA), "host", **options)
    return row_multiset(result_df.select("doc_id", "host", "text", "n_lines_removed"))


def test_removes_line_only_on_hosts_where_it_exceeds_max_ratio(spark):
    small_site = [(page, "small", f"Home\nstory {page}\n Home \r") for page in range(3)]
    large_site = [
        (page, "large", "Home\nHome" if page < 3 else f"story {page}")
        for page in range(6)
    ]
    assert run_boilerplate_removal(
        spark, small_site + large_site, max_ratio=0.5, min_pages=2
    ) == Counter(
        [
            *((page, "small", f"story {page}", 2) for page in range(3)),
            *((*row, 0) for row in large_site),
        ]
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_matches_brute_force_with_edge_cases_and_skewed_host(spark):
    rng = random.Random(1)
    hosts = ["hot", "hot", "hot", "b", "c", None]
    lines = ["", " ", "menu", " menu\t", "Menu", *(f"line {i}" for i in range(30))]
    rows = [
        (doc_id, rng.choice(hosts), "\n".join(rng.choices(lines, k=rng.randrange(12))))
        for doc_id in range(300)
    ]
    rows += (
        [(None, "hot", text) for text in ODD_TEXTS] + rows[:5] + [(7, "alone", "menu")]
    )
    rows.append((8, "hot", "\n".join(f"menu\nown {i}" for i in range(50_000))))
    expected = Counter(expected_cleaned_rows(rows, 0.15, 3))
    assert run_boilerplate_removal(spark, rows, max_ratio=0.15, min_pages=3) == expected
    assert {n_removed > 0 for *_, n_removed in expected} == {True, False}


def test_preserves_other_columns_and_handles_empty_input(spark):
    docs_df = documents(spark, [(1, "a", "x")], SCHEMA)
    result_df = remove_boilerplate(docs_df, "host")
    assert result_df.first().asDict() == {
        **docs_df.first().asDict(),
        "n_lines_removed": 0,
    }
    assert run_boilerplate_removal(spark, []) == {}


def test_html_to_text_extracts_lines(spark):
    pages = [
        '<title>T</title><script>a="</p>";</script><!-- x --><P class="a">one <b>two</b><br>1 < 2<style>p{',
        None,
    ]
    result_df = spark.createDataFrame(
        [(page,) for page in pages], "html string"
    ).select(html_to_text("html"))
    assert [text for (text,) in result_df.collect()] == ["T\none two\n1 < 2", None]


def test_cleans_sample_pages_without_hash_shuffle_or_python_udfs(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    pages = (
        read_table(spark, data_dir, "pages")
        .select("page_id", url_host("url"), html_to_text("html"))
        .collect()
    )
    result_df = pages_without_boilerplate(spark, data_dir)
    assert "hashpartitioning" not in get_physical_plan(
        result_df
    ) and "Python" not in get_physical_plan(result_df)
    assert row_multiset(result_df) == Counter(expected_cleaned_rows(pages, 0.05, 5))
    assert not result_df.filter("n_lines_removed > 0").isEmpty()
