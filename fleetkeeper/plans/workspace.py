"""Workspace that applies migration steps to each region's tables.

Regions whose table has been through the same steps share one query plan, so a step is validated
for all of them in one scan and the table is written once. The plans diverge when a step fails in
only some regions, or when it reads other tables and must be isolated to a single region.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, field, replace
from functools import cache, partial
from pkgutil import resolve_name

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetkeeper.errors import INVALID_VALUE_ERRORS, VerificationError
from fleetkeeper.functions.columns import (
    DEFAULT,
    IN_KEY,
    NOT_NULL,
    get_default_value,
    quoted,
)
from fleetkeeper.model import (
    AUDIT_LOG,
    CATALOG,
    MANAGER_SCHEMA,
    SCHEMAS,
    SERVER_SETTINGS,
    SIDE_ROWS,
    TENANT_SCHEMA,
    TenantTable,
)
from fleetkeeper.operators.alterations import (
    Alteration,
    CountRows,
    DeleteRows,
    RenameColumn,
    CompositeAlteration,
    UpdateRows,
    has_lossy_cast,
)
from fleetkeeper.operators.catalog import TABLE_ID, derive_tenant_columns
from fleetkeeper.operators.clustering import get_indexes
from fleetkeeper.operators.frames import (
    conform,
    create_empty_df,
    create_literal_df,
    union_all,
)
from fleetkeeper.plans import scripts
from fleetkeeper.plans.partitions import partition_by_tenant
from fleetkeeper.plans.scripts import APPLIED, Step
from fleetkeeper.session import run_in_parallel, materialize
from fleetkeeper.sources.catalog import (
    get_key_columns,
    resolve_table_location,
    get_stored_name,
)
from fleetkeeper.sources.layout import MISSING_TABLE_SCHEMA, TableLayout, Scope
from fleetkeeper.sources.store import Draft

# A region of None means all rows, with no region filter.
Region = str | None
TableId = tuple[str, str]

_UNLISTED = {(TENANT_SCHEMA, name) for name in (*SCHEMAS, SERVER_SETTINGS)} | {
    (MANAGER_SCHEMA, AUDIT_LOG)
}
# String literals and comments are matched only so that identifiers inside them are skipped.
_TABLE_NAME_PATTERN = re.compile(
    r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|--[^\n]*|/\*.*?\*/|(`?)(\w+)\1(?:\.(`?)(\w+)\3)?""",
    re.DOTALL,
)


@dataclass(frozen=True)
class StepResult:
    """A step's status and a callable that counts its affected rows, or violations on failure."""

    status: str
    count_rows: Callable[[], int] = int


@dataclass(frozen=True, eq=False)
class _TableContent:
    """A table's rows for a set of regions, with their storage location and cached row counts."""

    rows: DataFrame
    stored: str
    scope: Scope
    sizes: dict[Region, int] = field(default_factory=dict)
    changed: bool = False
    by_tenant: TenantTable | None = None


@dataclass
class RegionTables:
    """One region's tables after the steps applied so far. Procedures use this to read tables."""

    draft: Draft
    region: Region
    listed: set[TableId]
    load: Callable[[Region, TableId], _TableContent]
    as_cataloged: bool = False
    contents: dict[TableId, _TableContent] = field(default_factory=dict)
    emptied: list[_TableContent] = field(default_factory=list)
    # New skip_table value for each changed catalog entry; None if the table was dropped.
    entries: dict[TableId, bool | None] = field(default_factory=dict)

    def copy(self) -> RegionTables:
        mutable_fields = ("listed", "contents", "emptied", "entries")
        return replace(
            self, **{name: getattr(self, name).copy() for name in mutable_fields}
        )

    def find(self, name: str) -> TableId | None:
        """Resolve ``schema.table`` or an unqualified table name.

        An unqualified name resolves to the tenant schema first, then to a unique match elsewhere.
        """
        schema, dot, table = name.rpartition(".")
        known_tables = self.listed if self.as_cataloged else self.listed | _UNLISTED
        if (table_id := (schema if dot else TENANT_SCHEMA, table)) in known_tables:
            return table_id
        matches = [candidate for candidate in known_tables if candidate[1] == name]
        return matches[0] if len(matches) == 1 else None

    def content(self, table: TableId) -> _TableContent:
        return self.contents.get(table) or self.load(self.region, table)

    def read(self, name: str) -> DataFrame:
        content = self.content(self.find(name))
        return self.visible(content, _filter_regions(content.rows, [self.region]))

    def visible(self, content: _TableContent, df: DataFrame) -> DataFrame:
        return df.drop("region", *content.scope) if self.as_cataloged else df

    def key(self, content: _TableContent) -> list[str]:
        """Return the table's key columns.

        Within a region's database, a narrow table's row IDs are unique across tenants, so its
        cataloged key omits the tenant column.
        """
        key = get_key_columns(content.stored, content.rows.schema)
        is_narrow = self.as_cataloged and content.scope
        return [
            name for name in key if not (is_narrow and name == SIDE_ROWS.tenant_column)
        ]

    def sql(self, query: str) -> DataFrame:
        """Run a query, resolving qualified and unqualified table names within this region."""
        view_dfs: dict[str, DataFrame] = {}

        def register_view(name: str) -> str:
            unqualified = name.rpartition(".")[2]
            name = unqualified if self.find(unqualified) == self.find(name) else name
            view_dfs[name] = self.read(name)
            return quoted(name)

        text = (
            self.with_names_replaced(query, register_view)
            .replace("{", "{{")
            .replace("}", "}}")
        )
        ctes = ", ".join(
            f"{quoted(name)} AS (FROM {{t{i}}})" for i, name in enumerate(view_dfs)
        )
        # Wrap in a subquery to reject commands, which would take effect even in a dry run.
        select_sql = f"SELECT * FROM ({text}\n)"
        if not view_dfs:
            return self.draft.spark.sql(select_sql.format())
        format_args = {f"t{i}": df for i, df in enumerate(view_dfs.values())}
        return self.draft.spark.sql(f"WITH {ctes} {select_sql}", **format_args)

    def with_names_replaced(self, text: str, rename: Callable[[str], str]) -> str:
        def replace_match(match: re.Match) -> str:
            name = ".".join(filter(None, match.group(2, 4)))
            return rename(name) if self.find(name) else match[0]

        return _TABLE_NAME_PATTERN.sub(replace_match, text)


class Workspace:
    """Validates steps and adds them to lazy query plans. `save` writes each changed table once.

    An insert must materialize its rows to validate them. With ``saving``, rows inserted into an
    empty table are staged directly in the store, and `save` reuses those files unless a later
    step changes the rows.
    """

    def __init__(
        self,
        draft: Draft,
        regions: Sequence[Region],
        as_cataloged: bool = False,
        saving: bool = False,
    ):
        self._draft, self._saving = draft, saving
        self._staged: dict[DataFrame, TableLayout] = {}
        self._loaded: dict[tuple, _TableContent] = {}
        # Safe to collect: the catalog grows with the application's schema, not its data volume.
        self._catalog = draft.read(CATALOG).select(*TABLE_ID).collect()
        self.regions = {
            region: RegionTables(
                draft,
                region,
                {
                    entry[1:]
                    for entry in self._catalog
                    if region in (None, entry.region)
                },
                self._load,
                as_cataloged,
            )
            for region in regions
        }

    def run(self, step: Step, regions: Iterable[Region]) -> dict[Region, StepResult]:
        """Run a step in each region. Regions whose status isn't ``applied`` are left unchanged."""
        results, groups = {}, {}
        for region in regions:
            tables = self.regions[region]
            table = tables.find(scripts.target_of(step))
            is_unsupported = isinstance(step, scripts.Unsupported)
            is_create = (
                step.creates
                if is_unsupported
                else isinstance(step, scripts.CreateTable)
            )
            if is_create and table:
                results[region] = StepResult("table_exists")
            elif is_unsupported and (is_create or table):
                results[region] = StepResult(step.status)
            elif is_create:
                groups.setdefault(
                    ((step.schema_name, step.table), None, None), []
                ).append(region)
            elif table:
                read_region = region if _reads_tables(step, tables) else None
                groups.setdefault(
                    (table, tables.content(table), read_region), []
                ).append(region)
            else:
                missing_ok = isinstance(step, scripts.DropTable) and step.if_exists
                results[region] = StepResult(APPLIED if missing_ok else "missing_table")
        tasks = [
            partial(self._attempt, step, *key[:2], group)
            for key, group in groups.items()
        ]
        for group_results in run_in_parallel(self._draft.spark, tasks):
            results |= group_results
        return results

    def save(self) -> None:
        changed: dict[str, dict[_TableContent, list[Region]]] = {}
        for region, tables in self.regions.items():
            for dropped in tables.emptied:
                schema = (
                    self._draft.layout(SIDE_ROWS.name).schema
                    if dropped.scope
                    else MISSING_TABLE_SCHEMA
                )
                empty_df = create_empty_df(self._draft.spark, schema)
                self._draft.create_if_absent(dropped.stored, MISSING_TABLE_SCHEMA)
                self._draft.put_scopes(
                    dropped.stored, [(_region_scopes(dropped, [region]), empty_df)]
                )
            for content in (
                content for content in tables.contents.values() if content.changed
            ):
                changed.setdefault(content.stored, {}).setdefault(content, []).append(
                    region
                )
        save_tasks = [partial(self._save_table, *entry) for entry in changed.items()]
        run_in_parallel(self._draft.spark, [self._save_catalog, *save_tasks])
        for table in {
            content.by_tenant for group in changed.values() for content in group
        } - {None}:
            partition_by_tenant(self._draft, table)

    def _load(self, region: Region, table: TableId) -> _TableContent:
        """Load a stored table. Regions where it has the same schema share one cached instance."""
        stored_name, scope = resolve_table_location(self._draft, region, *table)
        layout = self._draft.layout(stored_name)
        schema = layout.schema_of(scope)
        scope = {name: value for name, value in scope.items() if name != "region"}
        if (key := (table, stored_name, schema.json())) not in self._loaded:
            parts = [part for _, part in layout.parts(scope) if part.schema == schema]
            df = self._draft.scan(parts[0] if region else layout, scope)
            self._loaded[key] = _TableContent(df, stored_name, scope)
        return self._loaded[key]

    def _attempt(
        self,
        step: Step,
        table: TableId,
        content: _TableContent | None,
        regions: list[Region],
    ) -> dict[Region, StepResult]:
        try:
            return self._change(step, table, content, regions)
        except AnalysisException as error:
            return dict.fromkeys(
                regions, StepResult(f"invalid: {error.getCondition()}")
            )
        except INVALID_VALUE_ERRORS as error:
            if len(regions) == 1:
                return {regions[0]: StepResult(f"failed: {error.getCondition()}")}
            return {r: self._attempt(step, table, content, [r])[r] for r in regions}

    def _change(
        self,
        step: Step,
        table: TableId,
        content: _TableContent | None,
        regions: list[Region],
    ) -> dict[Region, StepResult]:
        tables = self.regions[regions[0]]
        match step:
            case Alteration():
                return self._alter(step, table, content, regions)
            case scripts.InsertRows():
                source_df = tables.sql(step.query)
                if step.columns and len(step.columns) != len(source_df.columns):
                    return {tables.region: StepResult("invalid: COLUMN_COUNT")}
                source_df = source_df.toDF(*step.columns) if step.columns else source_df
                return {
                    tables.region: self._insert(
                        source_df, table, content, tables.region
                    )
                }
            case scripts.ReplaceContent():
                content = replace(
                    content, rows=materialize(tables.sql(step.query), "rows"), sizes={}
                )
            case scripts.CallProcedure():
                func = (
                    step.procedure
                    if callable(step.procedure)
                    else resolve_name(step.procedure)
                )
                result_df = func(
                    _filter_regions(content.rows, regions), tables, *step.args
                )
                content = replace(
                    content, rows=materialize(result_df, "rows"), sizes={}
                )
            case scripts.CreateTable():
                content = self._created(step, regions)
                self._list(table, regions, skip=not step.active)
            case scripts.PartitionByTenant():
                content = replace(content, by_tenant=self._tenant_table(table, content))
                self._list(table, regions, skip=False)
            case scripts.DropTable() if table in _UNLISTED and not tables.as_cataloged:
                return dict.fromkeys(regions, StepResult("protected_table"))
            case scripts.DropTable():
                self._list(table, regions, skip=None)
                for region in regions:
                    self.regions[region].emptied.append(content)
                    self.regions[region].contents.pop(table, None)
                return self._on_all_rows(content, regions)
        self._keep(table, content, regions)
        return self._on_all_rows(content, regions)

    def _alter(
        self,
        step: Alteration,
        table: TableId,
        content: _TableContent,
        regions: list[Region],
    ) -> dict[Region, StepResult]:
        tables = self.regions[regions[0]]
        df = _filter_regions(content.rows, regions)
        key = tables.key(content)
        visible_df = tables.visible(content, df)
        if error_status := step.refusal(df.schema) or _key_change_error(
            step, key, content
        ):
            return dict.fromkeys(regions, StepResult(error_status))
        with ExitStack() as view_stack:
            step = step.with_sql(partial(self._bound, view_stack, regions[0]))
            # Analysis raises here if an expression references a column not visible to the step.
            visible_df.selectExpr(*step.sql(), *map(quoted, step.needs()))
            is_violation, result_df = step.offends(df), step.apply(df)
            if is_violation is None and not step.sql():
                self._keep(table, replace(content, rows=result_df), regions)
                return self._on_all_rows(content, regions)
            is_violation = F.lit(False) if is_violation is None else is_violation
            # Hashing forces Spark to evaluate all expressions now, so errors fail only this step.
            force_eval = (
                F.hash(*(F.expr(expr).cast("string") for expr in step.sql() or ["0"]))
                > 0
            )
            counts = _count(
                df,
                regions,
                F.lit(True),
                step.matches(),
                is_violation,
                step.matches() & force_eval,
            )
            violations = {region: totals[2] for region, totals in counts.items()}
            if set(step.writes()) & set(key):
                flagged_df = df.withColumn(
                    "_misfit", F.when(step.matches(), is_violation)
                )
                violations = _count_violations(
                    _with_lenient_casts(step, df).apply(flagged_df), key, regions
                )
        content.sizes.update({region: totals[0] for region, totals in counts.items()})
        if not isinstance(step, CountRows):
            is_delete = isinstance(step, DeleteRows)
            row_counts = {
                region: totals[0] - totals[1] * is_delete
                for region, totals in counts.items()
            }
            self._keep(
                table,
                replace(content, rows=result_df, sizes=row_counts),
                [r for r in regions if not violations[r]],
            )
        return {
            region: StepResult(
                "failed" if violations[region] else APPLIED,
                partial(int, violations[region] or totals[1]),
            )
            for region, totals in counts.items()
        }

    def _insert(
        self,
        source_df: DataFrame,
        table: TableId,
        content: _TableContent,
        region: Region,
    ) -> StepResult:
        schema, (scope,) = content.rows.schema, _region_scopes(content, [region])
        if not set(source_df.columns) <= set(schema.names):
            return StepResult("missing_column")
        source_df, staged = (
            source_df.withColumns({n: F.lit(v) for n, v in scope.items()}),
            None,
        )
        is_initial_load = list(scope) == ["region"] and content.sizes.get(region) == 0
        can_write_as_is = sorted(source_df.dtypes) == sorted(
            content.rows.dtypes
        ) and not get_indexes(schema)
        if self._saving and is_initial_load and can_write_as_is:
            staged = self._draft.stage(
                content.stored, region, conform(source_df, schema)
            )
        source_df = (
            self._draft.scan(staged) if staged else materialize(source_df, "inserted")
        )
        values = [
            (
                col,
                (
                    F.col(quoted(col.name))
                    if col.name in source_df.columns
                    else get_default_value(col)
                ),
            )
            for col in schema
        ]
        insert_count, violations = _count(
            source_df, [region], F.lit(True), has_lossy_cast(source_df, values)
        )[region]
        result_df = _filter_regions(content.rows, [region]).unionByName(
            conform(source_df, schema)
        )
        if key := self.regions[region].key(content):
            cast_cols = [
                value.try_cast(col.dataType).alias(col.name) for col, value in values
            ]
            flagged_df = source_df.select(
                *cast_cols, has_lossy_cast(source_df, values).alias("_misfit")
            )
            violations = _count_violations(
                union_all([content.rows, flagged_df]), key, [region]
            )[region]
        if not violations:
            row_counts = (
                {region: content.sizes[region] + insert_count}
                if region in content.sizes
                else {}
            )
            self._keep(
                table, replace(content, rows=result_df, sizes=row_counts), [region]
            )
            if staged:
                self._staged[result_df] = staged
        return StepResult(
            "failed" if violations else APPLIED,
            partial(int, violations or insert_count),
        )

    def _created(
        self, step: scripts.CreateTable, regions: list[Region]
    ) -> _TableContent:
        empty_df = create_empty_df(self._draft.spark, step.columns)
        for column in {"region", *step.defaults, *step.key, *step.not_null}:
            constraints = {
                NOT_NULL: column in (*step.key, *step.not_null),
                IN_KEY: column in step.key,
            }
            default = (
                {DEFAULT: step.defaults[column]} if column in step.defaults else {}
            )
            empty_df = empty_df.withMetadata(
                column,
                {name: True for name in constraints if constraints[name]} | default,
            )
        return _TableContent(
            empty_df,
            get_stored_name(step.schema_name, step.table),
            {},
            dict.fromkeys(regions, 0),
        )

    def _tenant_table(self, table: TableId, content: _TableContent) -> TenantTable:
        if content.scope:
            return SIDE_ROWS
        entry_df = create_literal_df(
            self._draft.spark, [(table[1], table[0], "", False)], SCHEMAS[CATALOG]
        )
        column = derive_tenant_columns(entry_df).first().tenant_column
        return TenantTable(
            content.stored, content.rows.select(column).columns[0], (), table[0]
        )

    def _bound(self, view_stack: ExitStack, region: Region, expression: str) -> str:
        """Bind table names in an expression's subqueries to temp views of the region's tables."""

        def create_temp_view(name: str) -> str:
            view_name = f"table_{uuid.uuid4().hex}"
            self.regions[region].read(name).createTempView(view_name)
            view_stack.callback(self._draft.spark.catalog.dropTempView, view_name)
            return view_name

        return self.regions[region].with_names_replaced(
            expression, cache(create_temp_view)
        )

    def _keep(
        self, table: TableId, content: _TableContent, regions: Iterable[Region]
    ) -> None:
        content = replace(content, changed=True)
        for region in regions:
            self.regions[region].contents[table] = content

    def _list(
        self, table: TableId, regions: Iterable[Region], skip: bool | None
    ) -> None:
        for tables in map(self.regions.get, regions):
            tables.entries[table] = skip
            tables.listed = (
                tables.listed - {table} if skip is None else tables.listed | {table}
            )

    def _on_all_rows(
        self, content: _TableContent, regions: list[Region]
    ) -> dict[Region, StepResult]:
        return {
            r: StepResult(
                APPLIED, lambda r=r: _row_counts_by_region(content, regions)[r]
            )
            for r in regions
        }

    def _save_table(
        self, stored_name: str, contents: dict[_TableContent, list[Region]]
    ) -> None:
        def get_unstaged_rows(content: _TableContent) -> DataFrame:
            df = _filter_regions(content.rows, contents[content])
            return df.limit(0) if content.rows in self._staged else df

        contents_by_schema: dict[str, list[_TableContent]] = {}
        for content in contents:
            contents_by_schema.setdefault(content.rows.schema.json(), []).append(
                content
            )
        parts = [
            (
                [
                    scope
                    for content in group
                    for scope in _region_scopes(content, contents[content])
                ],
                union_all(map(get_unstaged_rows, group)),
            )
            for group in contents_by_schema.values()
        ]
        self._draft.create_if_absent(stored_name, MISSING_TABLE_SCHEMA)
        written_dfs = [self._draft.put_scopes(stored_name, parts)]
        staged = (self._staged[c.rows] for c in contents if c.rows in self._staged)
        actual = union_all(
            [
                *written_dfs,
                *(self._draft.adopt(stored_name, layout) for layout in staged),
            ]
        ).count()
        expected = sum(
            _row_counts_by_region(content, regions)[r]
            for content, regions in contents.items()
            for r in regions
        )
        if actual != expected:
            raise VerificationError(
                f"the new copy of {stored_name} has {actual} rows instead of {expected}"
            )

    def _save_catalog(self) -> None:
        entries = [
            (table, schema, region, skip)
            for region_key, tables in self.regions.items()
            for region in (
                [region_key]
                if region_key
                else {entry.region for entry in self._catalog}
            )
            for (schema, table), skip in tables.entries.items()
        ]
        if entries:
            changes_df = create_literal_df(self._draft.spark, entries, SCHEMAS[CATALOG])

            def merge_catalog_changes(catalog_df: DataFrame) -> DataFrame:
                metadata_df = catalog_df.drop("skip_table")
                upserts_df = changes_df.filter("skip_table IS NOT NULL").join(
                    metadata_df, TABLE_ID, "left"
                )
                return catalog_df.join(changes_df, TABLE_ID, "left_anti").unionByName(
                    upserts_df
                )

            self._draft.rewrite(CATALOG, merge_catalog_changes)


def _reads_tables(step: Step, tables: RegionTables) -> bool:
    if isinstance(step, Alteration):
        return any(
            tables.with_names_replaced(expr, lambda _: "") != expr
            for expr in step.sql()
        )
    return isinstance(
        step, scripts.InsertRows | scripts.ReplaceContent | scripts.CallProcedure
    )


def _key_change_error(
    step: Alteration, key: Sequence[str], content: _TableContent
) -> str | None:
    """Return an error status if the step removes a key column or modifies a storage scope column.

    Only key columns declared by a script may be renamed; jobs reference the others by name.
    """
    substeps = step.parts if isinstance(step, CompositeAlteration) else [step]
    renamed = {
        substep.column for substep in substeps if isinstance(substep, RenameColumn)
    }
    declared_keys = {
        col.name for col in content.rows.schema if col.metadata.get(IN_KEY)
    }
    scope_cols = {"region", *content.scope}
    removed = set(step.removes()) - (renamed & declared_keys)
    return (
        "key_column"
        if removed & {*key, *scope_cols} or set(step.writes()) & scope_cols
        else None
    )


def _with_lenient_casts(step: Alteration, df: DataFrame) -> Alteration:
    """Wrap an update's values in ``try_cast`` so invalid values become null instead of raising."""
    if not isinstance(step, UpdateRows):
        return step
    dtypes = dict(df.dtypes)
    values = {
        name: f"try_cast(({sql}\n) AS {dtypes[name]})"
        for name, sql in step.values.items()
    }
    return replace(step, values=values)


def _filter_regions(df: DataFrame, regions: Sequence[Region]) -> DataFrame:
    return df if None in regions else df.filter(F.col("region").isin(list(regions)))


def _region_scopes(content: _TableContent, regions: Iterable[Region]) -> list[Scope]:
    return [
        ({"region": region} if region else {}) | content.scope for region in regions
    ]


def _count(
    df: DataFrame, regions: Sequence[Region], *metrics: Column
) -> dict[Region, tuple]:
    """Sum numeric expressions, or count true conditions, per region in a single scan."""
    region_col = F.lit(None) if None in regions else F.col("region")
    metric_cols = (
        metric.cast("long").alias(f"n{i}") for i, metric in enumerate(metrics)
    )
    totals_df = (
        _filter_regions(df, regions)
        .select(region_col.alias("region"), *metric_cols)
        .groupBy("region")
        .sum()
    )
    totals = {
        row[0]: tuple(total or 0 for total in row[1:]) for row in totals_df.collect()
    }
    return {region: totals.get(region, (0,) * len(metrics)) for region in regions}


def _row_counts_by_region(
    content: _TableContent, regions: Sequence[Region]
) -> dict[Region, int]:
    if not content.sizes.keys() >= set(regions):
        content.sizes.update(
            {r: n for r, (n,) in _count(content.rows, regions, F.lit(1)).items()}
        )
    return content.sizes


def _count_violations(
    df: DataFrame, key: Sequence[str], regions: list[Region]
) -> dict[Region, int]:
    """Count written rows per region that are flagged ``_misfit`` or have a null or duplicate key.

    ``_misfit`` is null for rows the step doesn't write. A narrow table's tenant column is nullable.
    """
    grouped = _filter_regions(df, regions).groupBy(*map(quoted, key))
    agg_exprs = (
        "count(*) AS _all",
        "count(_misfit) AS _written",
        "count_if(_misfit) AS _misfits",
    )
    required = (
        name
        for name in key
        if name != SIDE_ROWS.tenant_column or "table_name" not in key
    )
    is_invalid_key = " OR ".join(
        ["_all > 1", *(f"{quoted(name)} IS NULL" for name in required)]
    )
    violation_count = F.expr(f"if({is_invalid_key}, _written, _misfits)")
    counts = _count(grouped.agg(*map(F.expr, agg_exprs)), regions, violation_count)
    return {region: count for region, (count,) in counts.items()}
