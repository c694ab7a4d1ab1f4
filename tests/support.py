"""Helpers for building inputs and comparing results."""

import math
import re
from collections import Counter
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from tellerlake.operators.rows import constant_rows
from tellerlake.operators.skew import HOT_ROWS_SETTING
from tellerlake.sources.feeds import TABLE_COLUMNS
from tellerlake.sources.tables import Table
from tests.specifications import specification

ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

SQL_TYPES = {
    "INTEGER": "int",
    "HUGEINT": "bigint",
    "VARCHAR": "string",
    "TIMESTAMP": "timestamp_ntz",
}

# Exercise large-scale code paths on small data by lowering the hot-key threshold and disabling auto-broadcast joins.
FORCE_SKEW_AND_SHUFFLE_CONF = {
    HOT_ROWS_SETTING: "3",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


class SimulatedCrash(Exception):
    """Raised to simulate a run being killed."""


def make_df(spark, schema, rows):
    """Create a DataFrame from tuples. Pass dates and timestamps as ISO strings."""
    column_names = StructType.fromDDL(schema).names
    return constant_rows(
        spark, [dict(zip(column_names, row, strict=True)) for row in rows], schema
    )


def row_multiset(df):
    """Collect a DataFrame's rows as a multiset of tuples."""
    return Counter(map(tuple, df.collect()))


def get_physical_plan(df):
    """Return a DataFrame's physical plan as a string."""
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def write_feeds(folder, sealed=True, **tables):
    """Append one Parquet file of rows to each given input table, and create any other missing tables empty.

    If ``sealed`` is true, add a ``_SUCCESS`` marker to each table written.
    """
    for name, columns in TABLE_COLUMNS.items():
        table_dir = Path(folder) / f"{name}.parquet"
        if name in tables or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            rows = tables.get(name, [])
            arrays = [
                pa.array([row[index] for row in rows]).cast(ARROW_TYPES[dtype])
                for index, dtype in enumerate(columns.values())
            ]
            pq.write_table(
                pa.table(arrays, names=list(columns)),
                table_dir / f"{uuid4().hex}.parquet",
            )
            if sealed:
                (table_dir / "_SUCCESS").touch()
    return str(folder)


@contextmanager
def counting_scans(spark, path_part):
    """Yield a list populated on exit with the read schema of each Parquet scan whose path contains ``path_part``."""
    read_schemas = []
    with executed_steps(spark) as plan_nodes:
        yield read_schemas
    for node in plan_nodes:
        operator, _, details = node.partition("Location:")
        if operator.startswith("FileScan parquet") and path_part in details:
            read_schemas.extend(re.findall(r"ReadSchema: struct<(.+)>", details))


def count_files_scanned(df):
    """Execute a DataFrame and return the number of files read. Its plan must be a single filtered scan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numFiles")
        .value()
    )


@contextmanager
def executed_steps(spark):
    """Yield a list populated on exit with the node descriptions of every query plan executed in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    node_descriptions = []

    def list_executions():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return status_store.executionsList()

    last_id = (
        list_executions().last().executionId() if list_executions().nonEmpty() else -1
    )
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield node_descriptions
    newest_first = list_executions().reverseIterator()
    while (
        newest_first.hasNext()
        and (execution := newest_first.next()).executionId() > last_id
    ):
        nodes = status_store.planGraph(execution.executionId()).allNodes().iterator()
        while nodes.hasNext():
            node_descriptions.append(nodes.next().desc())


def connect(data_dir):
    """Open an in-process DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for name in TABLE_COLUMNS:
        path = Path(data_dir) / f"{name}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def assert_matches_specification(df, name, data_dir):
    """Assert that columns, types and rows match the SQL specification. Only floats may differ, in the last digit."""
    with connect(data_dir) as connection:
        expected = connection.sql(specification(name))
        assert df.columns == expected.columns, f"{df.columns} != {expected.columns}"
        for (column, actual_type), expected_type in zip(
            df.dtypes, map(str, expected.types)
        ):
            assert actual_type == SQL_TYPES.get(
                expected_type, expected_type.lower()
            ), f"{column} is {actual_type}, not {expected_type}"
        expected_rows = sorted(expected.fetchall(), key=_sort_key)
    actual_rows = sorted(map(tuple, df.collect()), key=_sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


@contextmanager
def session_settings(spark, settings):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def stopping_at(table_path, after_publishing=False):
    """Inject and expect a crash just before, or just after, publishing the table whose path ends in ``table_path``."""
    original_publish = Table.publish

    def publish_with_crash(table, contents, **tags):
        is_target = table.folder.path.endswith(table_path)
        if after_publishing or not is_target:
            original_publish(table, contents, **tags)
        if is_target:
            raise SimulatedCrash("simulated stop")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="simulated stop"
    ):
        patch.setattr(Table, "publish", publish_with_crash)
        yield


def _sort_key(row):
    return [(value is not None, value) for value in row]


def _values_match(found, wanted):
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-15)
    return found == wanted
