"""Tests for the command-line interface."""

import pytest

from tellerlake.catalog import get_all_jobs
from tellerlake.cli import main
from tellerlake.sources.feeds import FEED_LAYOUTS, INTERACTIONS
from tellerlake.sources.warehouse import SILVER
from tests.small_bank import FEEDS
from tests.support import write_feeds

REFRESH_ARGS = ["refresh", "--run-ts", "2025-09-22 23:00"]


def test_list_prints_every_job_with_description(capsys):
    assert main(["list"]) == 0
    listed_jobs = [
        line.split()[0]
        for line in capsys.readouterr().out.splitlines()
        if line.endswith(".")
    ]
    assert listed_jobs == list(get_all_jobs())


def test_run_applies_business_date_and_window_options(spark, tmp_path):
    feeds_dir = write_feeds(tmp_path / "feeds", **FEEDS)
    output_dir = str(tmp_path / "result")
    options = [
        "--data",
        feeds_dir,
        "--output",
        output_dir,
        "--business-date",
        "2025-06-25",
        "--window-days",
        "2",
    ]
    assert main(["run", "transaction_activity", *options]) == 0
    assert [row[:3] for row in spark.read.parquet(output_dir).collect()] == [
        (1, 2, -9.75)
    ]


@pytest.fixture
def landing(tmp_path):
    for feed, layout in FEED_LAYOUTS.items():
        records = (
            ["" if value is None else str(value) for value in row[: len(layout)]]
            for row in FEEDS[feed]
        )
        (tmp_path / "landing" / feed).mkdir(parents=True)
        (tmp_path / "landing" / feed / "today.csv").write_text(
            "\n".join(map("|".join, [layout, *records]))
        )
    return tmp_path / "landing"


@pytest.mark.parametrize("options", [[], ["--infer-types"]])
def test_refresh_from_landing_files_registers_queryable_tables(
    spark, tmp_path, landing, capsys, options
):
    assert (
        main(
            [
                *REFRESH_ARGS,
                "--landing",
                str(landing),
                "--warehouse",
                str(tmp_path / "retail"),
                *options,
            ]
        )
        == 0
    )
    assert spark.table("retail_staging.stg_customer").count() == 5
    assert "failed: mobile_format on stg_customer.mobile (1)" in capsys.readouterr().out
    assert sorted(
        row.customer_id for row in spark.table("retail_gold.customer_360").collect()
    ) == [1, 2, 5]


def test_incremental_refresh_ingests_only_new_event_files(landing, warehouse):
    command = [
        *REFRESH_ARGS,
        "--new-files",
        str(landing),
        "--warehouse",
        warehouse.root.path,
    ]
    assert main(command) == 0
    (landing / INTERACTIONS / "tomorrow.csv").write_text(
        "header\n10|3|call|2025-09-23\n"
    )
    assert main([*command, "--run-ts", "2025-09-23 23:00"]) == 0
    assert (
        warehouse.table(SILVER, "fact_interactions").read().count()
        == len(FEEDS[INTERACTIONS]) + 1
    )


@pytest.mark.usefixtures("spark")
def test_strict_refresh_exits_with_error_on_data_quality_failure(tmp_path, capsys):
    assert (
        main(
            [
                *REFRESH_ARGS,
                "--data",
                write_feeds(tmp_path, **FEEDS),
                "--strict",
                "--select",
                "stg_customer",
            ]
        )
        == 1
    )
    assert "tests failed on ['stg_customer']" in capsys.readouterr().err


def test_refresh_requires_run_timestamp(tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(["refresh", "--data", str(tmp_path)])
    assert "required: --run-ts" in capsys.readouterr().err
