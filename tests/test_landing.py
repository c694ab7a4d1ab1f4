"""Tests for reading delimited files from disk. All records, including malformed ones, are synthetic."""

import gzip
from collections import Counter
from datetime import date, datetime

import pytest

from tellerlake.models.staging import STAGING_MODELS
from tellerlake.sources.bronze import load_bronze
from tellerlake.sources.casts import cast_sql
from tellerlake.sources.delimited import (
    infer_types,
    write_landing_files,
    read_delimited,
    read_lines,
)
from tellerlake.sources.feeds import FEED_LAYOUTS, INTERACTIONS, Feeds, header_layout
from tellerlake.sources.warehouse import QUARANTINE
from tests.small_bank import FEEDS
from tests.support import row_multiset, make_df, session_settings, write_feeds

LAYOUT = {"id": "bigint", "mobile": "string", "day": "date"}


def test_preserves_valid_text_and_reports_malformed_lines(spark, tmp_path):
    malformed_lines = ["id|mobile|day", "\t", " 3|x|", "4|x|2025-02-29", "5|x", "6|x||"]
    lines = [
        "1|the first line is the header|",
        '1|"+63|917"|2024-02-29',
        '2| 0917 |""',
        "",
        "  ",
        *malformed_lines,
    ]
    (tmp_path / "a b+%.csv").write_bytes("\r\n".join(lines).encode())
    valid_rows = [(1, "+63|917", date(2024, 2, 29), None), (2, " 0917 ", None, None)]
    expected = [
        ("a b+%.csv", *row)
        for row in [
            *valid_rows,
            *((None, None, None, line) for line in malformed_lines),
        ]
    ]
    assert row_multiset(read_delimited(spark, str(tmp_path), LAYOUT)) == Counter(
        expected
    )


def test_unbalanced_quote_does_not_shift_fields(spark, tmp_path):
    (tmp_path / "quotes.csv").write_text('id;mobile;day\n1;5" card;\n2;"open;\n')
    assert row_multiset(
        read_delimited(spark, str(tmp_path), LAYOUT, sep=";").select("id", "mobile")
    ) == Counter([(1, '5" card'), (2, '"open')])


def test_multi_partition_read_skips_only_the_header(spark, tmp_path):
    (tmp_path / "long.csv").write_text(
        "id|mobile|day\n" + "".join(f"{row_id}||\n" for row_id in range(5000))
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        assert sorted(
            row.id for row in read_delimited(spark, str(tmp_path), LAYOUT).collect()
        ) == list(range(5000))


def test_splits_large_landing_file_into_part_files(spark, tmp_path):
    data_lines = [("long.csv", line_no, f"{line_no}||") for line_no in range(50, 1, -1)]
    lines_df = make_df(
        spark,
        "file_name string, line_no bigint, line_text string",
        [*data_lines, ("long.csv", 1, "id|mobile|day")],
    )
    write_landing_files(lines_df, str(tmp_path), piece_lines=20)
    assert [
        part_file.read_text().splitlines()[0] for part_file in tmp_path.rglob("part-*")
    ] == ["id|mobile|day"] * 3
    assert row_multiset(
        read_delimited(spark, str(tmp_path), LAYOUT).select("file_name", "id")
    ) == Counter(row[:2] for row in data_lines)


def test_single_nonconforming_value_widens_inferred_type(spark, tmp_path):
    lines = [
        "a|b|c|d|e|f|g",
        "+1|1|1|2025-01-01|2025-01-01|1|",
        "0917|2147483648|1.5||2025-01-01 00:00:00.5|2025-01-01|",
        "x|x",
    ]
    (tmp_path / "drift.csv").write_text("\n".join(lines))
    inferred = (
        infer_types(read_lines(spark, str(tmp_path)), ["file_name"])
        .orderBy("position")
        .collect()
    )
    assert [row.inferred_type for row in inferred] == [
        "int",
        "bigint",
        "double",
        "date",
        "timestamp",
        "string",
        "string",
    ]
    assert [row.empty_count for row in inferred] == [0, 0, 0, 1, 0, 0, 2]


def test_reload_overwrites_bronze_and_quarantine_tables(spark, tmp_path, warehouse):
    for feed, layout in FEED_LAYOUTS.items():
        (tmp_path / "landing" / feed).mkdir(parents=True)
        (tmp_path / "landing" / feed / "first.csv").write_text(
            "|".join(layout) + "\n1|2|call|2025-01-01\nbroken\n"
        )
    for _ in range(2):
        load_bronze(warehouse, str(tmp_path / "landing"))
    assert row_multiset(spark.table(f"bank_bronze.{INTERACTIONS}")) == {
        ("first.csv", 1, 2, "call", date(2025, 1, 1)): 1
    }
    assert row_multiset(warehouse.table(QUARANTINE, INTERACTIONS).read()) == {
        ("first.csv", "broken"): 1
    }
    assert spark.table("bank_bronze.customer_raw").isEmpty()


def test_infers_schema_from_all_files_when_layout_is_omitted(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id|amount|when\n1|2|2025-01-01\nshort\n")
    (tmp_path / "b.csv").write_text("id|amount|when\n+2|2.5|2025-01-01 10:00:00\n")
    result_df = read_delimited(spark, str(tmp_path)).drop("file_name")
    assert result_df.dtypes == [
        ("id", "int"),
        ("amount", "double"),
        ("when", "timestamp_ntz"),
        ("bad_line", "string"),
    ]
    assert row_multiset(result_df) == Counter(
        [
            (1, 2.0, datetime(2025, 1, 1), None),
            (2, 2.5, datetime(2025, 1, 1, 10), None),
            (None, None, None, "short"),
        ]
    )
    (tmp_path / "c.csv").write_text("another|header\n")
    with pytest.raises(ValueError, match="common header"):
        read_delimited(spark, str(tmp_path))


@pytest.mark.parametrize("feed", FEED_LAYOUTS)
def test_staging_casts_bronze_strings_to_declared_types(spark, tmp_path, feed):
    typed_df = (
        Feeds(spark, write_feeds(tmp_path, **FEEDS))
        .read(feed)
        .select(*FEED_LAYOUTS[feed])
    )
    string_df = typed_df.select(
        *(typed_df[name].cast("string") for name in typed_df.columns)
    ).toDF(*header_layout(feed))
    staged_df = STAGING_MODELS[feed](string_df)
    expected_df = STAGING_MODELS[feed](typed_df)
    assert staged_df.dtypes == expected_df.dtypes and row_multiset(
        staged_df
    ) == row_multiset(expected_df)


@pytest.mark.parametrize(
    ("stored", "declared", "casts"),
    [
        ("string", "bigint", {"-7": -7, " 7": None, "+7": None, "9" * 20: None}),
        (
            "string",
            "date",
            {"2024-02-29": date(2024, 2, 29), "2025-02-29": None, "2025-1-1": None},
        ),
        ("double", "bigint", {7.0: 7, 7.5: None, 1e30: None}),
        ("int", "date", {20250101: None}),
        ("date", "timestamp_ntz", {"2025-01-01": datetime(2025, 1, 1)}),
        (
            "timestamp_ntz",
            "date",
            {"2025-01-01T00:00:00": date(2025, 1, 1), "2025-01-01T10:00:00": None},
        ),
    ],
)
def test_invalid_or_lossy_cast_returns_null(spark, stored, declared, casts):
    input_df = make_df(spark, f"value {stored}", [(value,) for value in casts])
    cast_df = input_df.selectExpr(cast_sql("value", stored, declared))
    assert [value for (value,) in cast_df.collect()] == list(casts.values())


def test_whole_file_and_line_by_line_reads_match(spark, tmp_path):
    texts = [
        "id\n1\n\n\t\n2",
        "\ufeffid\r\n1\r\n\r\n",
        "id\r1\r",
        "\n",
        "\nid\n",
        "id\né\u2028\x85\x0b\ufeff\n",
        "",
    ]
    for index, text in enumerate(texts):
        (tmp_path / f"{index} +%.txt").write_bytes(text.encode())
    assert (
        read_lines(spark, str(tmp_path)).filter("is_header").count() == len(texts) - 1
    )
    (tmp_path / "packed.txt.gz").write_bytes(gzip.compress(texts[0].encode()))
    whole_file, mixed, line_by_line = (
        row_multiset(read_lines(spark, str(tmp_path), max_bytes))
        for max_bytes in (1000, 6, 0)
    )
    assert whole_file == mixed == line_by_line
    assert (
        whole_file["packed.txt.gz", False, "\t"]
        == whole_file["1 +%.txt", True, "id"]
        == 1
    )
