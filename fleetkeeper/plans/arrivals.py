"""Steps shared by all tenant transfers: preparing rows and merging them into the destination."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetkeeper.errors import VerificationError
from fleetkeeper.functions.columns import get_default_value, quoted
from fleetkeeper.functions.digests import row_hash
from fleetkeeper.model import BY_GUID, SETTINGS, STAGING_REGIONS, TenantTable
from fleetkeeper.operators import masking, tenants, transfers
from fleetkeeper.operators.catalog import TABLE_ID
from fleetkeeper.operators.frames import conform, lookup, union_all, union_with_defaults
from fleetkeeper.operators.keyed import (
    find_missing_copies,
    latest_per_key,
    repeated,
    replace_into,
)
from fleetkeeper.operators.masking import PEOPLE_POLICY, Rule
from fleetkeeper.operators.sieve import KeyPrefilter
from fleetkeeper.plans import partitions
from fleetkeeper.plans.mirror import MirrorDeleteScope
from fleetkeeper.plans.sanitize import disconnect_webhooks, require_policy
from fleetkeeper.session import materialize
from fleetkeeper.sources.bundles import SOURCE_COLUMNS
from fleetkeeper.sources.catalog import ActiveTables
from fleetkeeper.sources.layout import TableLayout
from fleetkeeper.sources.store import Draft, Version
from fleetkeeper.sources.transit import (
    to_stored_columns,
    to_transit_columns,
    get_table_fields,
    to_transit_layout,
    to_transit_table,
)

REGION_ADDRESSES = {"US": "us.example.com", "EU": "eu.example.com"}
# Move columns that are joined onto rows in transit, in addition to ``request_id``.
ROUTE = ["dst_region", "dst_id", "keep_id", "mask"]

_TENANT_TABLE_KEY = [*TABLE_ID, "tenant_id"]
_COUNTERS = ("rows_before", "rows_moved", "rows_replaced", "rows_after", "_cleared")

SchemaAligner = Callable[[DataFrame, StructType], DataFrame]
BoundsProvider = Callable[[], DataFrame]


@dataclass(frozen=True)
class LoadResult:
    """The rows merged into a table, the replaced keys, and the input to `tenant_counts`."""

    arrivals: DataFrame
    replaced: DataFrame
    evidence: DataFrame


def outgoing_tenants(moves: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the source tenants of the moves with their `ROUTE` columns."""
    return transfers.source_tenants(moves, *ROUTE, *extra_columns)


def require_source_policy(
    source: Version, policy: Sequence[Rule], moves: DataFrame
) -> None:
    require_policy(source, (*policy, masking.INTEGRATION), moves, "region")


def require_destination_policy(
    tables: Version, policy: Sequence[Rule], moves: DataFrame
) -> None:
    require_policy(tables, policy, moves, "dst_region")
    require_policy(tables, [masking.WEBHOOK_SECRET], _staged(moves), "dst_region")


def ready_to_leave(
    table: TenantTable,
    rows: DataFrame,
    addresses: Mapping[str, str] = REGION_ADDRESSES,
    policy: Sequence[Rule] = PEOPLE_POLICY,
) -> DataFrame:
    """Mask rows flagged with ``mask``, and point re-keyed tenants' settings at their new region."""
    # Match only the table's own fields, so a rule for e.g. account_name can't mask routing columns.
    table_fields = get_table_fields(rows.schema, table)
    rules = [
        resolved
        for rule in masking.rules_for(table, policy)
        for resolved in rule.on(table_fields)
    ]
    rows = masking.mask(rows, rules, F.col("mask"))
    if table != SETTINGS:
        return rows
    for region, address in addresses.items():
        url_rule = masking.Overwrite("address", SETTINGS, "cfas_instance_url", address)
        is_rekeyed_to_region = ~F.col("keep_id") & (F.col("dst_region") == region)
        rows = masking.mask(rows, [url_rule], is_rekeyed_to_region)
    return masking.mask(rows, [masking.INTEGRATION], F.expr("mask AND NOT keep_id"))


def arriving(table: TenantTable, rows: DataFrame, **rules) -> DataFrame:
    """Mask rows and map them to their destination, then drop their `ROUTE` columns."""
    return tenants.map_to_destination(ready_to_leave(table, rows, **rules), table).drop(
        *ROUTE
    )


def new_bounds(tables: Version, moves: DataFrame, table: TenantTable) -> DataFrame:
    """Return a range partition bound per incoming tenant and dataset active at its source."""
    datasets = lookup(moves, ActiveTables(tables).entries(table), ["region"], "inner")
    return to_partition_bounds(datasets.withColumn("region", F.col("dst_region")))


def to_partition_bounds(datasets: DataFrame) -> DataFrame:
    name_expr = "concat(account_name, '_', dst_id) AS partition_name"
    return datasets.selectExpr(*TABLE_ID, name_expr, "dst_id AS last_id")


class DestinationLoader:
    """Loads tables into the destinations of a set of moves. Tables can be loaded in parallel."""

    def __init__(
        self,
        draft: Draft,
        moves: DataFrame,
        policy: Sequence[Rule] = PEOPLE_POLICY,
        mirror: MirrorDeleteScope | None = None,
    ):
        require_destination_policy(draft, policy, moves)
        self._draft = draft
        self._policy = policy
        self._mirror = mirror
        self._targets = transfers.destination_tenants(moves)
        self._masked = transfers.destination_tenants(moves.filter("mask"))
        self._near = tenants.IdRanges.around(self._targets)
        self._reached = KeyPrefilter(
            self._targets.selectExpr("region", "bigint(tenant_id) AS tenant_id")
        )

    @property
    def regions(self) -> list[str]:
        return list(self._near.by_region)

    def load(
        self,
        table: TenantTable,
        arrivals: DataFrame,
        bounds: BoundsProvider,
        by_tenant: bool = False,
    ) -> LoadResult:
        """Merge rows in `to_transit_columns` format, and mask the existing rows of masked tenants.

        Incoming rows are upserted by key. In a keyless table, the number of copies of a row is the
        larger of its incoming and existing counts. Existing rows in ``mirror`` scope are deleted.

        Only partitions in which an existing row changes are rewritten; other incoming rows are
        appended. A table partitioned by tenant is split at the new ``bounds``. Other tables are
        partitioned by tenant if ``by_tenant`` is set, or by region if they need a rewrite anyway.
        """
        draft, table = self._draft, to_transit_table(table)
        arrivals = _deduplicate_by_guid(arrivals, table).drop("request_id")
        target_folders = draft.folders(table.name, table.keys_of(self._targets))
        candidates = [
            self._nearby(table, rows)
            for rows in draft.parts(table.name, target_folders)
        ]
        existing = tenants.tenant_scan(
            union_with_defaults(candidates), table, self._targets
        )
        existing = materialize(
            (
                existing.select(table.key)
                if self._keys_tell(table, existing)
                else existing
            ),
            "held",
        )
        changed_keys = self._changing(table, candidates, existing, arrivals)
        replaced_keys = changed_keys.filter("_replaced").select(table.key)

        def merge_incoming(stored: DataFrame) -> DataFrame:
            rows = to_transit_columns(stored, table)
            retained = self._as_masked(table, self._spared(table, rows), rows.schema)
            incoming = _align_to_schema(table, arrivals, rows.schema)
            if table.keyless:
                target_rows = self._as_masked(
                    table, self._spared(table, existing), rows.schema
                )
                return to_stored_columns(
                    retained.unionByName(find_missing_copies(incoming, target_rows))
                )
            return to_stored_columns(
                replace_into(retained, incoming, table.key, (), replaced_keys)
            )

        layout, rewrite_folders = self._extent(table, changed_keys, bounds, by_tenant)
        before = to_transit_columns(draft.read(table.name, rewrite_folders), table)
        after = to_transit_columns(
            draft.rewrite(table.name, merge_incoming, rewrite_folders, layout), table
        )

        # In a keyless table, incoming rows can only be matched to existing rows by value.
        keyless_aligner = partial(self._as_masked, table) if table.keyless else None
        tagged = [
            _select_keys_and_tags(
                table, layout, before, ["rows_before"], keyless_aligner
            ),
            _select_keys_and_tags(
                table,
                layout,
                arrivals,
                ["rows_moved"],
                partial(_align_to_schema, table),
            ),
            _select_keys_and_tags(
                table, layout, replaced_keys, ["rows_replaced"], None
            ),
            _select_keys_and_tags(table, layout, after, ["rows_after"], conform),
        ]
        if self._mirror:
            tagged += [
                _select_keys_and_tags(
                    table, layout, changed_keys.filter("_cleared"), ["_cleared"], None
                )
            ]
        if unchanged_folders := sorted({*target_folders} - {*rewrite_folders}):
            unchanged = self._nearby(table, draft.read(table.name, unchanged_folders))
            unchanged = tenants.tenant_scan(unchanged, table, self._targets)
            tagged += [
                _select_keys_and_tags(
                    table,
                    layout,
                    unchanged,
                    ["rows_before", "rows_after"],
                    keyless_aligner,
                )
            ]
        return LoadResult(
            arrivals,
            replaced_keys,
            self._by_tenant(table, layout, union_all(tagged), existing),
        )

    def _nearby(self, table: TenantTable, stored: DataFrame) -> DataFrame:
        return to_transit_columns(stored.filter(self._near.admit(table)), table)

    def _spared(self, table: TenantTable, rows: DataFrame) -> DataFrame:
        return self._mirror.spared(table, rows) if self._mirror else rows

    def _as_masked(
        self, table: TenantTable, rows: DataFrame, schema: StructType
    ) -> DataFrame:
        return masking.mask_tenants(
            conform(rows, schema), table, self._policy, self._masked
        )

    def _keys_tell(self, table: TenantTable, rows: DataFrame) -> bool:
        """Return whether rows can be identified by key, even after masking."""
        key_schema = rows.select(table.key).schema
        rules = masking.rules_for(table, self._policy)
        return not table.keyless and not any(rule.on(key_schema) for rule in rules)

    def _changing(
        self,
        table: TenantTable,
        candidates: Sequence[DataFrame],
        existing: DataFrame,
        arrivals: DataFrame,
    ) -> DataFrame:
        """Return the keys of existing rows that will be ``_replaced``, ``_cleared`` or masked."""
        matched = existing.select(table.key).join(
            arrivals.select(table.key), table.key[::-1], "left_semi"
        )
        changed_keys = [
            matched.filter(F.lit(not table.keyless)).selectExpr(
                "*", "true AS _replaced"
            )
        ]
        if self._mirror:
            deleted_keys = self._mirror.covered(table, existing.select(table.key))
            changed_keys.append(deleted_keys.selectExpr("*", "true AS _cleared"))
        if rules := masking.rules_for(table, self._policy):
            unmasked = (
                rows.filter(masking.would_change(rows, rules)) for rows in candidates
            )
            keys = union_all(rows.select(table.key) for rows in unmasked)
            changed_keys.append(tenants.tenant_scan(keys, table, self._masked))
        return materialize(union_all(changed_keys), "keys")

    def _by_tenant(
        self,
        table: TenantTable,
        layout: TableLayout,
        tagged: DataFrame,
        existing: DataFrame,
    ) -> DataFrame:
        """Attribute tagged rows to their tenants for reconciliation.

        Tenants with no incoming rows only need row counts, so their hashes are set to null.
        Rows that may match an ``existing`` row also get their hash in ``_single``. All others
        must be incoming rows, so they can be compared by checksum instead of row by row.
        """
        if self._keys_tell(table, existing):
            existing_keys = conform(existing, tagged.select(table.key).schema)
        else:
            masked = _select_keys_and_tags(
                table, layout, existing, [], partial(self._as_masked, table)
            )
            existing_keys = masked.select("_hash")
        tagged = KeyPrefilter(existing_keys).blank_others(
            tagged.selectExpr("*", "true AS _known"), "_known"
        )
        tenant_rows = tenants.with_tenant_ids(tagged, table, self._targets)
        tenant_rows = tenant_rows.withColumn(
            "tenant_id", F.col("tenant_id").try_cast("bigint")
        )
        tenant_rows = self._reached.blank_others(tenant_rows, "_hash")
        tags = (
            name if name in tenant_rows.columns else f"boolean(NULL) {name}"
            for name in _COUNTERS
        )
        per_row_hash = "if(_known, _hash, NULL) AS _single"
        return tenant_rows.selectExpr(
            *_TENANT_TABLE_KEY,
            f"{table.keyless} AS keyless",
            "_hash",
            per_row_hash,
            *tags,
        )

    def _extent(
        self,
        table: TenantTable,
        changed_keys: DataFrame,
        bounds: BoundsProvider,
        by_tenant: bool,
    ) -> tuple[TableLayout, list[str]]:
        """Return the table's layout after the load and the partition folders to rewrite."""
        draft = self._draft
        rewrite_folders = (
            [] if changed_keys.isEmpty() else draft.folders(table.name, changed_keys)
        )
        old = new = draft.layout(table.name)
        if old.bounds:
            rewrite_folders = sorted(
                {*rewrite_folders, *partitions.split_ranges(draft, table, bounds())}
            )
        elif by_tenant:
            new = partitions.by_tenant(draft, table)
        elif rewrite_folders:
            new = partitions.by_region(draft, table)
        return new, (
            rewrite_folders
            if new.partition_by == old.partition_by
            else list(old.folders)
        )


def tenant_counts(loads: Iterable[LoadResult]) -> DataFrame:
    """Compute reconciliation counts per tenant and table.

    ``rows_missing`` counts incoming rows not stored with their expected values. ``rows_removed``
    counts existing rows deleted by mirroring and not replaced. Incoming rows with no existing match
    are compared by a single checksum, so mismatches in several of them count as one missing row.
    """
    return union_all(_aggregate_counts(load.evidence) for load in loads)


def _aggregate_counts(tagged: DataFrame) -> DataFrame:
    sign = "if(rows_moved, 1, if(rows_after, -1, 0))"
    hash_halves = "shiftright(_hash, 32)", "shiftright(shiftleft(_hash, 32), 32)"
    checksum_differs = " OR ".join(f"sum({sign} * {half}) <> 0" for half in hash_halves)
    hash_counts = tagged.groupBy(*_TENANT_TABLE_KEY, "keyless", "_single").agg(
        *[F.expr(f"count({name}) AS {name}") for name in _COUNTERS],
        F.expr(f"{checksum_differs} AS _differing"),
    )
    mismatch_count = "if(_single IS NULL AND rows_moved > 0 AND _differing, 1, 0)"
    metrics = {name: name for name in _COUNTERS} | {
        "rows_replaced": "if(keyless, least(rows_before, rows_moved), rows_replaced)",
        "rows_missing": f"greatest(rows_moved - rows_after, {mismatch_count})",
    }
    totals = hash_counts.groupBy(_TENANT_TABLE_KEY).agg(
        *[F.expr(f"sum({expr}) AS {name}") for name, expr in metrics.items()]
    )
    removed_count = "greatest(_cleared - rows_replaced, 0) AS rows_removed"
    return totals.selectExpr("* EXCEPT (_cleared)", removed_count)


def verify_counts(counts: DataFrame) -> None:
    is_balanced = "rows_after = rows_before + rows_moved - rows_replaced - rows_removed"
    failures = counts.filter(f"NOT {is_balanced} OR rows_missing > 0")
    if (
        failure := failures.selectExpr("*", f"{is_balanced} AS balanced")
        .orderBy("balanced")
        .first()
    ):
        reason = "changed values" if failure.balanced else "lost or doubled rows"
        raise VerificationError(f"the load {reason}: {failure}")


def disconnect_masked_destinations(draft: Draft, moves: DataFrame) -> None:
    disconnect_webhooks(
        draft, _staged(moves).agg(F.collect_set("dst_region")).first()[0]
    )


def _staged(moves: DataFrame) -> DataFrame:
    return moves.filter(f"mask AND dst_region IN {STAGING_REGIONS}")


def _select_keys_and_tags(
    table: TenantTable,
    layout: TableLayout,
    rows: DataFrame,
    tags: Sequence[str],
    shape: SchemaAligner | None,
) -> DataFrame:
    """Select keys and boolean tags. If ``shape`` is given, also hash each row's stored form."""
    columns = [*map(quoted, table.key), *(f"true AS {name}" for name in tags)]
    if not shape:
        return rows.selectExpr(*columns)
    parts = to_transit_layout(layout, table).parts()
    aligned = (shape(rows.filter(predicate), part.schema) for predicate, part in parts)
    return union_all(
        df.selectExpr(*columns, f"{row_hash(df.schema)} _hash") for df in aligned
    )


def _deduplicate_by_guid(arrivals: DataFrame, table: TenantTable) -> DataFrame:
    """Deduplicate rows of tenants that share a GUID, as if their requests ran sequentially."""
    if table.tenant_key != BY_GUID:
        return arrivals
    if not table.keyless:
        return materialize(
            latest_per_key(arrivals, table.key, ["request_id"]), "arrivals"
        )
    value_columns = [quoted(name) for name in arrivals.columns if name != "request_id"]
    counts = arrivals.groupBy(*value_columns, "request_id").agg(
        F.expr("count(*) AS _copies")
    )
    max_counts = counts.groupBy(value_columns).agg(F.expr("max(_copies) AS _copies"))
    return materialize(repeated(max_counts, "_copies").drop("_copies"), "arrivals")


def _align_to_schema(
    table: TenantTable, arrivals: DataFrame, schema: StructType
) -> DataFrame:
    """Align rows to the destination schema, using its defaults for columns missing at the source.

    A column missing at the destination fails the write. Transfers reject that case up front, but
    a migration may run while a transfer is interrupted.
    """
    input_columns, exprs = arrivals.columns, {}
    for field in schema if SOURCE_COLUMNS in input_columns else ():
        if field.name in input_columns and field.name not in table.key:
            value = F.col(quoted(field.name)).cast(field.dataType)
            in_source = F.array_contains(SOURCE_COLUMNS, field.name)
            exprs[field.name] = F.when(in_source, value).otherwise(
                get_default_value(field)
            )
    if extra_columns := [
        name for name in input_columns if name not in (*schema.names, SOURCE_COLUMNS)
    ]:
        source_columns = (
            F.col(SOURCE_COLUMNS)
            if SOURCE_COLUMNS in input_columns
            else F.lit(input_columns)
        )
        error = F.raise_error(
            f"the destination of {table.name} lacks one of {extra_columns}"
        )
        schema_check = F.when(
            F.arrays_overlap(source_columns, F.lit(extra_columns)), error
        )
        exprs[table.tenant_column] = schema_check.otherwise(F.col(table.tenant_column))
    return conform(arrivals.withColumns(exprs) if exprs else arrivals, schema)
