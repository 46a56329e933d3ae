"""Preview migration steps against the stored tables without writing anything."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetkeeper.errors import INVALID_VALUE_ERRORS
from fleetkeeper.model import CATALOG, SIDE_ROWS, TENANT_SCHEMA
from fleetkeeper.operators.alterations import Alteration
from fleetkeeper.operators.frames import create_literal_df, lookup
from fleetkeeper.plans.scripts import CreateTable, DropTable, Step, target_of
from fleetkeeper.sources.catalog import get_stored_name
from fleetkeeper.sources.store import Version

_METRICS_SCHEMA = (
    "region string, step_no int, rows_affected bigint, violations bigint, error string"
)


def preview(version: Version, steps: Sequence[Step]) -> DataFrame:
    """Report each step's status, affected rows and violations for every region in the catalog.

    Steps are evaluated independently, and all steps on one table share a single scan. Steps that
    run a query or a procedure are reported as ``unchecked``; use a dry run of the script to measure
    those. If a step's SQL raises an error, such as a division by zero, its status is ``failed:``
    followed by the error condition, as in a real run.
    """
    rejection_structs, steps_by_table = [], {}
    for step_no, step in enumerate(steps, 1):
        rejection_structs.append(
            _step_metrics_struct(step_no, refusal=_rejection_reason(version, step))
        )
        if isinstance(step, Alteration) and not _measurement_error(
            step, _read_table(version, step.table)
        ):
            steps_by_table.setdefault(step.table, {})[step_no] = step
    catalog = version.read(CATALOG)
    regions = catalog.agg(F.collect_set("region")).first()[0]
    metric_rows = [
        row
        for table, table_steps in steps_by_table.items()
        for row in _measure_steps(_read_table(version, table), table_steps, regions)
    ]
    metrics_df = create_literal_df(version.spark, metric_rows, _METRICS_SCHEMA)
    status = F.expr("coalesce(refusal, error, if(violations > 0, 'violations', 'ok'))")
    return (
        lookup(
            _aggregate_per_region(catalog, rejection_structs),
            metrics_df,
            ["region", "step_no"],
        )
        .fillna(0)
        .withColumn("status", status)
        .select("region", "step_no", "status", "rows_affected", "violations")
    )


def _rejection_reason(version: Version, step: Step) -> Column:
    """Build an aggregate over a region's catalog giving the step's rejection reason, or null."""
    schema, _, table = target_of(step).rpartition(".")
    in_schema = F.col("schema_name") == schema if schema else F.lit(True)
    exists = F.bool_or((F.col("table_name") == table) & in_schema)
    if isinstance(step, CreateTable):
        return F.when(exists, "table_exists")
    if isinstance(step, DropTable):
        return F.when(~(exists | F.lit(step.if_exists)), "missing_table")
    is_stored = version.has(get_stored_name(schema or TENANT_SCHEMA, table))
    when_missing = F.when(~(exists | F.lit(is_stored)), "missing_table")
    if isinstance(step, Alteration):
        return when_missing.otherwise(
            _measurement_error(step, _read_table(version, step.table))
        )
    return when_missing.otherwise("unchecked")


def _measurement_error(step: Alteration, df: DataFrame) -> str | None:
    if reason := step.refusal(df.schema):
        return reason
    try:
        df.select(step.matches())
        step.apply(df)
    except AnalysisException as error:
        reads_tables = error.getCondition() == "TABLE_OR_VIEW_NOT_FOUND"
        return "unchecked" if reads_tables else f"invalid: {error.getCondition()}"
    return None


def _measure_steps(
    df: DataFrame, steps: Mapping[int, Alteration], regions: Sequence[str]
) -> Iterator[tuple]:
    """Yield at most one metrics row per region and step.

    If the shared scan hits an invalid value, retry per step and then per region to isolate it.
    """
    try:
        metric_rows = _measure(
            df.filter(F.col("region").isin(regions)), steps
        ).collect()
    except INVALID_VALUE_ERRORS as error:
        if len(steps) > 1:
            for step_no, step in steps.items():
                yield from _measure_steps(df, {step_no: step}, regions)
        elif len(regions) > 1:
            for region in regions:
                yield from _measure_steps(df, steps, [region])
        else:
            (step_no,) = steps
            for region in regions:
                yield region, step_no, 0, 0, f"failed: {error.getCondition()}"
    else:
        for row in metric_rows:
            yield row.region, row.step_no, row.rows_affected, row.violations, None


def _measure(df: DataFrame, steps: Mapping[int, Alteration]) -> DataFrame:
    aggregates = []
    for step_no, step in steps.items():
        is_violation = step.offends(df)
        rows_affected = F.count_if(step.matches())
        violations = F.count_if(F.lit(False) if is_violation is None else is_violation)
        # Hashing forces Spark to evaluate every expression, even those that can't cause violations.
        force_eval = (
            F.hash(*(F.expr(sql).cast("string") for sql in step.sql() or ["0"])) > 0
        )
        counts = {"rows_affected": rows_affected, "violations": violations}
        aggregates.append(
            _step_metrics_struct(
                step_no, **counts, tried=F.count_if(step.matches() & force_eval)
            )
        )
    return _aggregate_per_region(df, aggregates)


def _step_metrics_struct(step_no: int, **values: Column) -> Column:
    fields = (value.alias(name) for name, value in values.items())
    return F.struct(F.lit(step_no).alias("step_no"), *fields)


def _aggregate_per_region(df: DataFrame, aggregates: Sequence[Column]) -> DataFrame:
    """Compute struct aggregates per region in one pass and explode them into one row each."""
    aggregated_df = df.groupBy("region").agg(F.array(aggregates).alias("steps"))
    return aggregated_df.select("region", F.inline("steps"))


def _read_table(version: Version, name: str) -> DataFrame:
    schema, _, table = name.rpartition(".")
    if version.has(stored_name := get_stored_name(schema or TENANT_SCHEMA, table)):
        return version.read(stored_name)
    return version.read(
        SIDE_ROWS.name, table_name=table, **{"schema_name": schema} if schema else {}
    )
