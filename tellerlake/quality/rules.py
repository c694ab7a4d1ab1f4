"""Declarative data quality checks: rules applied to model columns and evaluated into a single report."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from threading import Lock

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    struct,
    unhex,
    when,
)
from pyspark.sql.types import BinaryType, DataType

from tellerlake.functions import explode_rows
from tellerlake.operators.rows import constant_rows, drop_missing, union_all
from tellerlake.quality import checks
from tellerlake.sources.tables import Manifest, Table

Tables = Mapping[str, DataFrame]


@dataclass(frozen=True)
class RowRule:
    """A rule evaluated on each row independently. ``fails`` maps a column name to the failure condition."""

    name: str
    fails: Callable[[str], Column]
    blocking: bool = True


@dataclass(frozen=True)
class ValueRule:
    """A rule evaluated on each distinct non-null value of a column. A model's value rules share one scan.

    Attributes:
        failures: Takes a value's row count and whether it exists in the parent, and returns its failure count.
        value: Takes the column name and returns the expression to group by, null for rows that cannot fail.
        parent, field: The parent model and column in which values are looked up.
    """

    name: str
    failures: Callable[[Column, Column], Column]
    value: Callable[[str], Column] = col
    parent: str | None = None
    field: str | None = None
    blocking: bool = True


@dataclass(frozen=True)
class TableRule:
    """A custom rule that spans multiple rows and runs its own scan.

    Attributes:
        violations: Takes the model's DataFrame, the column name and all tables, and returns the violations.
        weight: Column holding the failure count of each violation. If unset, each counts as one failure.
        parent: Another model that the rule reads.
    """

    name: str
    violations: Callable[[DataFrame, str, Tables], DataFrame]
    weight: str | None = None
    parent: str | None = None
    blocking: bool = True


Rule = RowRule | ValueRule | TableRule


@dataclass(frozen=True)
class Check:
    """A rule applied to one column of a model."""

    model: str
    column: str
    rule: Rule


NOT_NULL = RowRule("not_null", isnull)
MOBILE_FORMAT = RowRule("mobile_format", checks.not_local_mobile)
UNIQUE = ValueRule(
    "unique", lambda row_count, _in_parent: (row_count > 1).cast("bigint")
)
# For hex digest keys: decoding to binary halves their size and preserves uniqueness.
UNIQUE_DIGEST = replace(UNIQUE, value=unhex)


def unique_with(*others: str) -> ValueRule:
    """Build a rule that counts one failure per duplicate composite key of the checked column and ``others``."""
    return replace(
        UNIQUE,
        name=f"unique_with_{'_'.join(others)}",
        value=lambda column: struct(column, *others),
    )


def accepted_values(*values: object) -> ValueRule:
    """Build a rule that counts one failure per distinct non-null value not in ``values``."""
    return ValueRule(
        "accepted_values",
        lambda _row_count, _in_parent: lit(1),
        lambda column: when(~col(column).isin(*values), col(column)),
    )


def foreign_key(parent: str, field: str) -> ValueRule:
    """Build a rule that counts one failure per row whose non-null key is missing from the parent model."""
    return ValueRule(
        "relationships",
        lambda count, in_parent: when(~in_parent, count),
        parent=parent,
        field=field,
    )


def warn_only(rule: Rule) -> Rule:
    """Return a copy of the rule whose failures are reported but do not block publishing the table."""
    return replace(rule, blocking=False)


def declare_checks(model: str, **column_rules: Sequence[Rule]) -> list[Check]:
    """Build a model's checks from the rules given for each column."""
    return [
        Check(model, column, rule)
        for column, rules in column_rules.items()
        for rule in rules
    ]


def get_suite_model(suite: Sequence[Check]) -> str:
    """Return the model a suite checks. The suite must cover exactly one model."""
    (model,) = {check.model for check in suite}
    return model


def get_parent_models(suite: Sequence[Check]) -> set[str]:
    """Return the parent models referenced by a suite's rules."""
    return {
        check.rule.parent
        for check in suite
        if not isinstance(check.rule, RowRule) and check.rule.parent
    }


def run_checks(
    tables: Tables,
    suite: Sequence[Check],
    weights: Mapping[str, str] | None = None,
    count_rows: bool = False,
) -> DataFrame:
    """Return one row per check with ``model``, ``column_name``, ``test``, ``failures`` and ``passed``.

    Each model is scanned once for all of its row and value rules. The checked values are then unioned
    with the parent keys in a single aggregation, so no check needs a join.

    Args:
        weights: Maps a pre-aggregated model to the column holding the number of rows each row represents.
        count_rows: Whether to add ``row_count``, computed from the same scans. A model's row count is reported
            on one of its row or value checks, and is null for its other checks and for an empty model.
    """
    checks_by_id = dict(enumerate(suite))
    batched_checks = {
        check_id: check
        for check_id, check in checks_by_id.items()
        if not isinstance(check.rule, TableRule)
    }
    row_count_ids = _row_count_check_ids(batched_checks) if count_rows else []
    failure_dfs = (
        [_value_failures(tables, batched_checks, weights or {}, row_count_ids)]
        if batched_checks
        else []
    )
    for check_id, check in checks_by_id.items():
        if check_id not in batched_checks:
            violations_df = check.rule.violations(
                tables[check.model], check.column, tables
            )
            weight = col(check.rule.weight) if check.rule.weight else lit(1)
            failure_df = violations_df.select(
                lit(check_id).alias("check_no"), weight.alias("failures")
            )
            failure_dfs.append(
                failure_df.withColumn("row_count", lit(None).cast("bigint"))
            )

    check_metadata = [
        {
            "check_no": check_id,
            "model": check.model,
            "column_name": check.column,
            "test": check.rule.name,
            "failures": 0,
        }
        for check_id, check in checks_by_id.items()
    ]
    schema = "check_no int, model string, column_name string, test string, failures bigint, row_count bigint"
    metadata_df = constant_rows(
        next(iter(tables.values())).sparkSession, check_metadata, schema
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("failures", "row_count")]
    total_dfs = (
        [union_all(failure_dfs).groupBy("check_no").agg(*sum_exprs)]
        if failure_dfs
        else []
    )
    report_df = (
        union_all([metadata_df, *total_dfs])
        .groupBy("check_no")
        .agg(
            *(F.max(name).alias(name) for name in ("model", "column_name", "test")),
            *sum_exprs,
        )
    )
    report_df = report_df.drop("check_no").withColumn("passed", col("failures") == 0)
    return report_df if count_rows else report_df.drop("row_count")


class ReportTable:
    """A table holding the latest check results for each model. Recording results is thread-safe."""

    def __init__(self, table: Table) -> None:
        self.table = table
        self._lock = Lock()
        self._counted: dict[tuple[str, str | None], Manifest] = {}

    def record(
        self, tables: Tables, suite: Sequence[Check], stamp: str | None = None
    ) -> None:
        """Run one model's checks and overwrite its results. ``stamp`` identifies the data version checked."""
        model = get_suite_model(suite)
        report_df = run_checks(tables, suite, count_rows=True)
        staged_manifest = self.table.stage(report_df, "model", rebalance=False)
        results = replace(staged_manifest, schema=report_df.drop("row_count").schema)
        with self._lock:
            latest = self.table.latest()
            _, other_results = self.table.split(latest.contents, [model])
            self.table.publish(
                other_results + results,
                **{**latest.tags, model: _suite_signature(suite, stamp)},
            )
            if not all(isinstance(check.rule, TableRule) for check in suite):
                self._counted[model, stamp] = staged_manifest

    def has_counted(self, model: str, stamp: str | None) -> bool:
        """Return whether this instance has recorded a row count for the model at data version ``stamp``."""
        return (model, stamp) in self._counted

    def row_counts(self, stamps: Mapping[str, str | None]) -> DataFrame:
        """Return the recorded ``model`` and ``row_count`` rows for ``stamps``. They sum to each model's row count."""
        manifest = sum(
            (self._counted[model, stamp] for model, stamp in stamps.items()), Manifest()
        )
        return self.table.scan(manifest).select("model", "row_count")

    def covers(self, suite: Sequence[Check], stamp: str | None) -> bool:
        """Return whether the model's stored results match this suite and the data version ``stamp``."""
        return self.table.latest().tags.get(get_suite_model(suite)) == _suite_signature(
            suite, stamp
        )

    def passed(self, suite: Sequence[Check]) -> bool:
        """Return True if none of the model's blocking checks has a recorded failure."""
        failed_df = self.table.read().filter(
            (col("model") == get_suite_model(suite)) & ~col("passed")
        )
        failed_checks = set(
            map(tuple, failed_df.select("column_name", "test").collect())
        )
        return not any(
            check.rule.blocking and (check.column, check.rule.name) in failed_checks
            for check in suite
        )


def _suite_signature(suite: Sequence[Check], stamp: str | None) -> str:
    return (
        f"{stamp}: {', '.join(f'{check.column} {check.rule.name}' for check in suite)}"
    )


def _row_count_check_ids(checks_by_id: Mapping[int, Check]) -> list[int]:
    """Pick one check per model to count rows: the first value rule, which already counts values, or a row rule."""
    check_id_by_model: dict[str, int] = {}
    for check_id in sorted(
        checks_by_id,
        key=lambda check_id: isinstance(checks_by_id[check_id].rule, RowRule),
    ):
        check_id_by_model.setdefault(checks_by_id[check_id].model, check_id)
    return list(check_id_by_model.values())


def _value_failures(
    tables: Tables,
    checks_by_id: Mapping[int, Check],
    weights: Mapping[str, str],
    row_count_ids: Collection[int],
) -> DataFrame:
    """Compute ``failures`` per check and distinct value for row and value rules.

    Checks in ``row_count_ids`` also return each value's ``row_count`` and keep nulls as a group that never fails.
    """
    value_dfs = []
    for model in dict.fromkeys(check.model for check in checks_by_id.values()):
        df, model_checks = tables[model], {
            check_id: check
            for check_id, check in checks_by_id.items()
            if check.model == model
        }
        exprs = {
            check_id: _counted_value(check) for check_id, check in model_checks.items()
        }
        dtypes = dict(
            zip(
                model_checks,
                (field.dataType for field in df.select(*exprs.values()).schema),
            )
        )
        entries = (
            {
                "check_no": lit(check_id),
                "value": _as_bytes(exprs[check_id], dtypes[check_id]),
            }
            for check_id in model_checks
        )
        weight = col(weights[model]) if model in weights else lit(1)
        value_dfs.append(df.select(explode_rows(*entries), weight.alias("rows")))
        for check_id, check in model_checks.items():
            if isinstance(check.rule, ValueRule) and check.rule.parent:
                key = _as_bytes(
                    col(check.rule.field).try_cast(dtypes[check_id]), dtypes[check_id]
                )
                value_dfs.append(
                    tables[check.rule.parent].select(
                        lit(check_id).alias("check_no"), key.alias("value")
                    )
                )

    values_df = union_all(value_dfs)
    has_value = isnotnull("value")
    counts_rows = col("check_no").isin(*row_count_ids)
    filtered_df = (
        values_df.filter(has_value | counts_rows)
        if row_count_ids
        else drop_missing(values_df, "value")
    )
    value_counts_df = filtered_df.groupBy("check_no", "value").agg(
        F.sum("rows").alias("total"), bool_or(col("rows").isNull()).alias("in_parent")
    )
    count = col("total")
    in_parent = col("in_parent")
    failure_exprs = (
        when(
            col("check_no") == check_id,
            count if isinstance(rule, RowRule) else rule.failures(count, in_parent),
        )
        for check_id, rule in (
            (check_id, check.rule) for check_id, check in checks_by_id.items()
        )
    )
    return value_counts_df.select(
        "check_no",
        when(has_value, coalesce(*failure_exprs)).alias("failures"),
        when(counts_rows, count).cast("bigint").alias("row_count"),
    )


def _counted_value(check: Check) -> Column:
    """Return the grouping expression for a check. All rows that fail a row rule map to the same value."""
    if isinstance(check.rule, RowRule):
        return when(check.rule.fails(check.column), "")
    return check.rule.value(check.column)


def _as_bytes(value: Column, dtype: DataType) -> Column:
    return value if dtype == BinaryType() else value.cast("string").cast("binary")
