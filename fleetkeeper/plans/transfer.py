"""Tenant transfer pipeline: validate, export, load, verify, audit and finally retire the source."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetkeeper.errors import InvalidRequestError
from fleetkeeper.model import (
    ACCOUNTS,
    AUDIT_LOG,
    CATALOG,
    KEEP_ID_JOB,
    MANAGER_SCHEMA,
    REGISTRY,
    REKEY_JOB,
    SETTINGS,
    SIDE_ROWS,
    TENANT_GUID,
    TRANSFER_JOBS,
    TenantTable,
)
from fleetkeeper.operators import masking, tenants, transfers
from fleetkeeper.operators.catalog import TABLE_ID, active_tables
from fleetkeeper.operators.frames import lookup
from fleetkeeper.operators.keyed import replace_into, with_unused_ids
from fleetkeeper.plans import arrivals
from fleetkeeper.plans.arrivals import REGION_ADDRESSES, ROUTE
from fleetkeeper.plans.mirror import MirrorDeleteScope
from fleetkeeper.plans.partitions import drop_tenants
from fleetkeeper.session import run_in_parallel, materialize
from fleetkeeper.sources.bundles import Bundle, TenantSubset, export_bundle
from fleetkeeper.sources.catalog import ActiveTables, find_standalone_tables
from fleetkeeper.sources.store import Draft, TableStore, Version

CATALOG_MISMATCHES = "catalog_mismatches"

_LOAD_PREFIX = "load/"
_ACCOUNT_NAME_KEY = ["region", "account_name"]


@dataclass(frozen=True)
class Transfer:
    """A resumable run that processes the transfer requests of one job type.

    With ``keep_id``, a tenant keeps its id, is marked as transferred, and is retired by deleting
    its account row. Otherwise it gets a new id at the destination, its settings point to the
    destination's address, and it is retired by soft-disabling its settings row.

    Every active table in the source catalog is transferred. A request is rejected if the
    destination is missing any of those tables' columns. The whole run is rejected, before it
    changes anything, if the masking ``policy`` can't be applied to the source or destination
    region of a masked move.

    A tenant's rows that exist only at the destination are kept, unless ``mirror`` is set (see
    `MirrorDeleteScope`).

    Values are verified twice: the bundle against its manifest, and the stored rows against the
    bundle. No tenant is retired unless both checks pass.

    Every step commits its changes together with a checkpoint marker under the run's ``name``.
    Restarting a run with the same name, from any process, executes only the pending steps.
    """

    store: TableStore
    name: str
    requests: DataFrame
    bundle_folder: str
    run_time: datetime
    keep_id: bool = False
    addresses: Mapping[str, str] = field(default_factory=REGION_ADDRESSES.copy)
    policy: Sequence[masking.Rule] = masking.PEOPLE_POLICY
    mirror: bool = False

    def run(self, max_steps: int | None = None) -> bool:
        """Execute pending steps, up to ``max_steps``. Return True if the run is complete."""
        mode = self._kind + ", mirrored" * self.mirror
        if (
            original_mode := self.store.current().marks.get(self._own("admit"), mode)
        ) != mode:
            raise InvalidRequestError(
                f"the run {self.name} was started as the other kind of transfer: {original_mode}"
            )
        for step_names, run_stage in self._stages():
            pending_steps = [
                name
                for name in step_names
                if self._own(name) not in self.store.current().marks
            ]
            if steps_to_run := pending_steps[:max_steps]:
                with self.store.draft() as draft:
                    run_stage(draft, steps_to_run)
                    draft.marks |= {self._own(name): mode for name in steps_to_run}
            if steps_to_run != pending_steps:
                return False
            if max_steps is not None:
                max_steps -= len(steps_to_run)
        return True

    def moves(self) -> DataFrame:
        return self.store.read(self._own("moves"))

    def refused(self) -> DataFrame:
        """Return the rejected requests with their ``status`` and ``missing_columns``."""
        return self.store.read(self._own("refused"))

    def arrivals(self) -> dict[TenantTable, DataFrame]:
        """Return each table's bundled rows with their new region and tenant, and ``request_id``."""
        bundle = Bundle(self.store.spark, self.bundle_folder)
        return {table: _read_incoming_rows(bundle, table) for table in bundle.tables}

    def table_report(self) -> DataFrame:
        """Report moved, replaced and final row counts per move and active destination table.

        Only tables with rows at the destination are listed. A mirror run also reports removed
        rows, so it includes the tables that it emptied.
        """
        counts = self.store.read(self._own("counts"))
        join_keys = {"dst_region": "region", "dst_id": "tenant_id"}
        move_counts = lookup(self.moves(), counts, join_keys, "inner")
        active_tables_df = active_tables(self.store.read(CATALOG))
        return lookup(move_counts, active_tables_df, TABLE_ID, "left_semi").select(
            "request_id",
            "schema_name",
            "table_name",
            "src_id",
            "dst_id",
            *self._counters,
        )

    def tenant_report(self) -> DataFrame:
        """Report each move's `table_report` totals, registry flag and remaining source accounts."""
        counters = self._counters
        totals = (
            self.table_report()
            .groupBy("request_id")
            .agg(*[F.sum(n).alias(n) for n in counters])
        )
        flags = self.store.read(REGISTRY).select(
            "region", "account_name", "transferred"
        )
        accounts = self.store.read(SIDE_ROWS.name, table_name=ACCOUNTS)
        account_counts = accounts.groupBy("region", "cfac_id").agg(
            F.expr("count(*) AS source_accounts_left")
        )
        report = lookup(self.moves(), totals, ["request_id"])
        report = lookup(
            report, flags, {"dst_region": "region", "account_name": "account_name"}
        )
        report = lookup(
            report, account_counts, {"region": "region", "src_id": "cfac_id"}
        )
        return report.fillna(0).selectExpr(
            "request_id",
            "account_name",
            "src_id AS tenant_id",
            *counters,
            "transferred",
            "source_accounts_left",
        )

    def _stages(self) -> Iterator[tuple[list[str], Callable[[Draft, list[str]], None]]]:
        """Yield each stage's step names and a function that runs a subset of those steps."""
        yield ["admit"], lambda draft, _: self._admit(draft)
        yield ["export"], lambda draft, _: self._export(draft)
        if self._own("finish") not in self.store.current().marks:
            bundle = Bundle(self.store.spark, self.bundle_folder)
            yield [_LOAD_PREFIX + table.name for table in bundle.tables], partial(
                self._load, bundle
            )
            yield ["finish"], lambda draft, _: self._finish(draft)

    def _own(self, name: str) -> str:
        return f"transfers/{self.name}/{name}"

    def _admit(self, draft: Draft) -> None:
        """Validate the requests and register the accepted tenants.

        Both results are committed atomically, so no other run can allocate the same ids and a
        resumed run doesn't reject its own tenants as already registered.
        """
        catalog = ActiveTables(draft)
        validated_df = materialize(
            _validate_requests(self.requests, draft, catalog, [self._kind]), "wishes"
        )
        accepted_df = transfers.accepted_moves(validated_df)
        arrivals.require_source_policy(draft, self.policy, accepted_df)
        arrivals.require_destination_policy(draft, self.policy, accepted_df)

        def register_tenants() -> None:
            registry = draft.read(REGISTRY)
            moves = (
                accepted_df
                if self.keep_id
                else transfers.allocate_ids(accepted_df, registry)
            )
            moves = draft.put(self._own("moves"), catalog.with_guids(moves, "src_id"))
            register(draft, transfers.build_registry_entries(moves))

        rejected_df = transfers.resolve_request_statuses(
            self.requests, validated_df
        ).filter("status <> 'ok'")
        run_in_parallel(
            draft.spark,
            [register_tenants, partial(draft.put, self._own("refused"), rejected_df)],
        )

    def _export(self, draft: Draft) -> None:
        """Export the tenants' rows, masking first so the replaced values never reach the bundle."""
        moves = self.moves()
        arrivals.require_source_policy(draft, self.policy, moves)
        entries = draft.read(REGISTRY).withColumnRenamed("partition_id", "tenant_id")
        export_bundle(
            draft,
            entries.join(moves, _ACCOUNT_NAME_KEY),
            self.bundle_folder,
            rekey_to="dst_id",
            carry=[*ROUTE, "request_id", TENANT_GUID],
            by_tenant=False,
            prepare=partial(
                arrivals.ready_to_leave, addresses=self.addresses, policy=self.policy
            ),
        )

    def _load(self, bundle: Bundle, draft: Draft, steps: Sequence[str]) -> None:
        """Merge incoming rows into the tables named in ``steps``.

        The draft is committed only if all incoming rows are stored and no row is lost.
        """
        moves = self.moves()
        delete_scope = (
            MirrorDeleteScope(draft, _bundled_tables(bundle, moves))
            if self.mirror
            else None
        )
        create_loader = partial(
            arrivals.DestinationLoader, draft, moves, self.policy, delete_scope
        )
        _, loader = run_in_parallel(draft.spark, [bundle.validate, create_loader])

        def load_table(table: TenantTable) -> arrivals.LoadResult:
            get_bounds = partial(arrivals.new_bounds, draft, moves, table)
            return loader.load(
                table, _read_incoming_rows(bundle, table), get_bounds, self.keep_id
            )

        load_tasks = [
            partial(load_table, table)
            for table in bundle.tables
            if _LOAD_PREFIX + table.name in steps
        ]
        counts = arrivals.tenant_counts(run_in_parallel(draft.spark, load_tasks))
        arrivals.verify_counts(draft.append(self._own("counts"), counts))

    def _finish(self, draft: Draft) -> None:
        moves = self.moves()
        disconnect = partial(arrivals.disconnect_masked_destinations, draft, moves)
        run_in_parallel(
            draft.spark,
            [partial(finish_moves, draft, moves, self.run_time), disconnect],
        )

    @property
    def _kind(self) -> str:
        return KEEP_ID_JOB if self.keep_id else REKEY_JOB

    @property
    def _counters(self) -> list[str]:
        return [
            "rows_moved",
            "rows_replaced",
            *["rows_removed"] * self.mirror,
            "rows_after",
        ]


def dry_run(store: TableStore, requests: DataFrame) -> DataFrame:
    """Validate every transfer request against the current tables and return its ``status``.

    The tables that cause each catalog mismatch are written to the ``catalog_mismatches`` report.
    """
    catalog = store.read(CATALOG)
    version = store.current()
    validated_df = materialize(
        _validate_requests(requests, version, ActiveTables(version), TRANSFER_JOBS),
        "wishes",
    )
    with store.draft() as draft:
        draft.put(
            CATALOG_MISMATCHES, transfers.mismatched_tables(validated_df, catalog)
        )
    return transfers.resolve_request_statuses(
        requests, validated_df.drop("missing_columns")
    )


def plan_moves(
    requests: DataFrame,
    version: Version,
    job_names: Sequence[str],
    allocate_ids: bool = True,
) -> DataFrame:
    """Plan the moves for the requests of ``job_names`` and materialize them for reuse.

    Callers that only need the sources can disable ``allocate_ids`` to skip the cost of allocating
    destination ids.
    """
    catalog = ActiveTables(version)
    moves = transfers.accepted_moves(
        _validate_requests(requests, version, catalog, job_names)
    )
    moves = materialize(catalog.with_guids(moves, "src_id"), "moves")
    if allocate_ids and REKEY_JOB in job_names:
        return materialize(
            transfers.allocate_ids(moves, version.read(REGISTRY)), "moves"
        )
    return moves


def register(draft: Draft, entries: DataFrame) -> None:
    draft.rewrite(REGISTRY, lambda df: replace_into(df, entries, _ACCOUNT_NAME_KEY))


def finish_moves(draft: Draft, moves: DataFrame, run_time: datetime) -> None:
    """Record verified moves in both regions' audit logs and retire their sources."""
    write_audit = partial(
        append_audit, draft, transfers.build_audit_rows(moves, run_time)
    )
    run_in_parallel(draft.spark, [write_audit, partial(retire_sources, draft, moves)])


def retire_sources(draft: Draft, moves: DataFrame) -> None:
    """Retire the source tenant of each move flagged ``retire``, according to its transfer type."""
    for (keep_id,) in moves.filter("retire").select("keep_id").distinct().collect():
        retiring = transfers.source_tenants(
            moves.filter(f"retire AND keep_id = {keep_id}")
        )
        (drop_accounts if keep_id else disable_settings)(draft, retiring)


def append_audit(draft: Draft, entries: DataFrame) -> None:
    """Append `transfers.build_audit_rows` output to the audit log without rewriting its files."""
    audit_log = draft.read(SIDE_ROWS.name, table_name=AUDIT_LOG)
    audit_rows = with_unused_ids(
        entries, audit_log, "row_id", ["request_id", "side"]
    ).withColumns(
        {"schema_name": F.lit(MANAGER_SCHEMA), "table_name": F.lit(AUDIT_LOG)}
    )
    draft.append(SIDE_ROWS.name, audit_rows)


def drop_accounts(draft: Draft, retiring: DataFrame) -> None:
    """Retire tenants by deleting their rows from the accounts table only."""
    drop_tenants(draft, SIDE_ROWS, retiring, table_name=ACCOUNTS)
    for table in find_standalone_tables(draft, ACCOUNTS):
        drop_tenants(
            draft, replace(table, tenant_column=SIDE_ROWS.tenant_column), retiring
        )


def disable_settings(draft: Draft, retiring: DataFrame) -> None:
    """Retire tenants by soft-disabling their settings rows."""
    affected_keys = SETTINGS.keys_of(
        retiring.unionByName(tenants.disabled_tenant_ids(retiring))
    )
    draft.rewrite(
        SETTINGS.name, lambda df: tenants.soft_disable(df, retiring), affected_keys
    )


def copy_masked_people(
    store: TableStore, moves: DataFrame
) -> dict[TenantTable, DataFrame]:
    """Copy only the users and contacts of masked moves, and return the copied rows per table."""
    moves = moves.filter("mask")
    with store.draft() as draft:
        arrivals.require_source_policy(draft, masking.PEOPLE_POLICY, moves)
        subset = TenantSubset(draft, arrivals.outgoing_tenants(moves))
        loader = arrivals.DestinationLoader(draft, moves)
        tables = [
            t
            for t in subset.catalog.stored
            if masking.rules_for(t, masking.PEOPLE_POLICY)
        ]

        def copy_table(table: TenantTable) -> DataFrame:
            is_covered = masking.is_covered_by(
                masking.rules_for(table, masking.PEOPLE_POLICY)
            )
            incoming_df = materialize(
                subset.rows(table, arrivals.arriving).filter(is_covered), "arrivals"
            )
            loader.load(
                table, incoming_df, partial(arrivals.new_bounds, draft, moves, table)
            )
            return incoming_df

        copied_dfs = run_in_parallel(
            store.spark, [partial(copy_table, table) for table in tables]
        )
        arrivals.disconnect_masked_destinations(draft, moves)
    return dict(zip(tables, copied_dfs, strict=True))


def _read_incoming_rows(bundle: Bundle, table: TenantTable) -> DataFrame:
    return tenants.map_to_destination(bundle.rows(table), table).drop(
        "tenant_id", *ROUTE
    )


def _bundled_tables(bundle: Bundle, moves: DataFrame) -> DataFrame:
    """Return each move's destination tables from the manifest, ignoring later catalog changes."""
    manifest_df = lookup(bundle.manifest(), moves, _ACCOUNT_NAME_KEY, "inner")
    return manifest_df.withColumn("region", F.col("dst_region"))


def _validate_requests(
    requests: DataFrame,
    version: Version,
    catalog: ActiveTables,
    job_names: Sequence[str],
) -> DataFrame:
    """Validate requests before filtering to ``job_names``, since duplicates can span job types."""
    validated_df = transfers.validate_distinct_requests(
        requests, version.read(REGISTRY), version.read(CATALOG)
    )
    job_requests = validated_df.filter(F.col("job_name").isin(*job_names))
    return transfers.reject_schema_mismatches(job_requests, catalog.missing_columns())
