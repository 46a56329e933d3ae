"""Look up, filter, re-key and disable tenant rows.

A set of tenants is a DataFrame with ``region`` and ``tenant_id``, since ids are scoped to a
region. For tables keyed by account guid, it also has ``tenant_guid``.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetkeeper.functions.columns import first_match, one_of, quoted
from fleetkeeper.model import BY_ID, SETTINGS, TENANT_GUID, TenantTable
from fleetkeeper.operators.frames import lookup
from fleetkeeper.operators.keyed import update_where
from fleetkeeper.session import materialize

# A disabled tenant's settings row is re-keyed to its id multiplied by this factor.
DISABLE_FACTOR = 1_000_000
STAGING_PREFIX = "STAGE-"
ID_RANGES_PER_REGION = 8
_ID_BUCKETS = 64

Span = tuple[int, int]


def lookup_tenants_by_name(
    names: DataFrame, registry: DataFrame, region: str = "region"
) -> DataFrame:
    """Return the registry rows that match ``names`` on region and ``account_name``, once each."""
    lookup_keys = names.select(F.col(region).alias("region"), "account_name").distinct()
    matched = registry.join(lookup_keys, ["region", "account_name"], "left_semi")
    return matched.withColumnRenamed("partition_id", "tenant_id")


def resolve_tenants(registry: DataFrame, accounts: DataFrame) -> DataFrame:
    """Join registered account names to account rows on region and tenant id."""
    names = registry.selectExpr("region", "account_name", "partition_id AS tenant_id")
    ids = accounts.selectExpr(
        "region", "row_id AS account_row_id", "cfac_id AS tenant_id", "guid"
    )
    return names.join(ids, ["region", "tenant_id"]).select(
        "region", "account_name", "account_row_id", "tenant_id", "guid"
    )


def join_tenants(
    df: DataFrame, table: TenantTable, tenants: DataFrame, how: str
) -> DataFrame:
    """Join a table's rows to ``tenants`` on region and tenant key.

    A string tenant column is never cast to a number. Tenant keys are converted to strings instead.
    """
    if table.tenant_key == BY_ID:
        join_keys = {"region": "region", table.tenant_column: "tenant_id"}
        return lookup(df, tenants.drop(TENANT_GUID), join_keys, how)
    lookup_df = tenants.withColumn("tenant_id", table.value_for("tenant_id")).drop(
        TENANT_GUID
    )
    df = df.withColumn("_tenant_key", F.col(quoted(table.tenant_column)).cast("string"))
    join_keys = {"region": "region", "_tenant_key": "tenant_id"}
    return lookup(df, lookup_df.filter("tenant_id IS NOT NULL"), join_keys, how).drop(
        "_tenant_key"
    )


def tenant_scan(df: DataFrame, table: TenantTable, tenants: DataFrame) -> DataFrame:
    """Filter to the given tenants' rows, keeping all columns and introducing no duplicates."""
    return join_tenants(df, table, tenants.select(table.tenant_identity), "left_semi")


def with_tenant_ids(df: DataFrame, table: TenantTable, tenants: DataFrame) -> DataFrame:
    """Label rows with their table and a numeric ``tenant_id``.

    For a string tenant column, each row is returned once per matching tenant, or with a null id
    if no tenant matches.
    """
    if table.tenant_key == BY_ID:
        return table.labelled(df)
    tenant_ids = tenants.selectExpr(
        *table.tenant_identity, "tenant_id AS _owner"
    ).distinct()
    return table.labelled(join_tenants(df, table, tenant_ids, "left"), "_owner").drop(
        "_owner"
    )


def pruned_scan(df: DataFrame, table: TenantTable, tenants: DataFrame) -> DataFrame:
    """Run `tenant_scan` with predicate pushdown on the tenants' regions and id ranges."""
    return tenant_scan(df.filter(IdRanges.around(tenants).admit(table)), table, tenants)


@dataclass(frozen=True)
class IdRanges:
    """A bounded number of id ranges per region that cover a set of tenants of any size."""

    by_region: Mapping[str, Sequence[Span]]

    @classmethod
    def around(
        cls, tenants: DataFrame, max_ranges: int = ID_RANGES_PER_REGION
    ) -> IdRanges:
        """Build covering ranges from the min and max id per bucket, in a single aggregation.

        Bucketing by bit length and remainder bounds the number of spans collected. For a small set
        of tenants, each id usually gets its own span.
        """
        group_by = (
            "region",
            F.expr("length(bin(tenant_id))"),
            F.expr(f"tenant_id % {_ID_BUCKETS}"),
        )
        aggregates = F.expr("min(tenant_id) AS low"), F.expr("max(tenant_id) AS high")
        spans: dict[str, list[Span]] = {}
        valid_tenants = tenants.filter("region IS NOT NULL AND tenant_id IS NOT NULL")
        for row in valid_tenants.groupBy(*group_by).agg(*aggregates).collect():
            spans.setdefault(row.region, []).append((row.low, row.high))
        return cls(
            {
                region: _merge_spans(spans[region], max_ranges)
                for region in sorted(spans)
            }
        )

    def admit(self, table: TenantTable) -> Column:
        """Return a pushdown predicate matching all of the tenants' rows, and possibly others."""
        if table.tenant_key != BY_ID or not self.by_region:
            return F.expr(one_of("region", self.by_region))

        def build_predicate(region: str, spans: Sequence[Span]) -> str:
            col = quoted(table.tenant_column)
            id_filter = " OR ".join(
                f"{col} >= {low}L AND {col} <= {high}L" for low, high in spans
            )
            return f"{one_of('region', [region])} AND ({id_filter})"

        return F.expr(
            " OR ".join(build_predicate(*entry) for entry in self.by_region.items())
        )


def _merge_spans(spans: Iterable[Span], max_ranges: int) -> list[Span]:
    """Merge spans into at most ``max_ranges`` covering ranges, splitting at the widest gaps."""
    (start, end), *remaining = sorted(spans)
    gaps = []
    for low, high in remaining:
        gaps += [(end, low)] * (low > end + 1)
        end = max(end, high)
    widest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: max_ranges - 1]
    )
    endpoints = [start, *(endpoint for gap in widest_gaps for endpoint in gap), end]
    return list(zip(endpoints[::2], endpoints[1::2]))


def without_tenants(df: DataFrame, table: TenantTable, tenants: DataFrame) -> DataFrame:
    return join_tenants(df, table, tenants.select(table.tenant_identity), "left_anti")


def flag_tenants(
    df: DataFrame, table: TenantTable, tenants: DataFrame, flag_col: str
) -> DataFrame:
    """Add a boolean column indicating whether each row belongs to one of the given tenants."""
    flags = tenants.selectExpr(*table.tenant_identity, f"true AS {flag_col}")
    deduplicated = flags.dropDuplicates(["region", table.tenant_identity[-1], flag_col])
    return join_tenants(df, table, deduplicated, "left").fillna({flag_col: False})


def rekey_assignments(table: TenantTable, new_id: str) -> dict[str, Column]:
    """Return the tenant column assignment for a new tenant id. Account guids are preserved."""
    return {table.tenant_column: table.value_for(new_id, guid=table.tenant_column)}


def map_to_destination(df: DataFrame, table: TenantTable) -> DataFrame:
    """Set each row's region and tenant column from its ``dst_region`` and ``dst_id``.

    Only these two columns change; other values that equal or contain the old id don't.
    """
    return df.withColumns(
        {"region": F.col("dst_region")} | rekey_assignments(table, "dst_id")
    )


def relocate(df: DataFrame, table: TenantTable, moves: DataFrame) -> DataFrame:
    """Return the moving tenants' rows with their new region and id, plus the ``request_id``."""
    id_map = moves.selectExpr(
        "request_id", "region", "src_id AS tenant_id", "dst_region", "dst_id"
    )
    rows_to_move = join_tenants(df, table, id_map, "inner")
    return map_to_destination(rows_to_move, table).drop("dst_region", "dst_id")


def build_staging_id_map(registry: DataFrame) -> DataFrame:
    """Map each tenant to ``new_id``, the lowest id of its account names in its staging region."""
    staging_ids = registry.filter(
        F.col("region").startswith(STAGING_PREFIX)
    ).selectExpr(
        f"substr(region, {len(STAGING_PREFIX) + 1}) AS region",
        "account_name",
        "partition_id AS new_id",
    )
    return (
        registry.join(staging_ids, ["region", "account_name"])
        .groupBy("region", F.col("partition_id").alias("tenant_id"))
        .agg(F.min("new_id").alias("new_id"))
    )


def remap_tenant_id(
    df: DataFrame, table: TenantTable, id_map: DataFrame, output_col: str
) -> DataFrame:
    """Set ``output_col`` to the tenant's ``new_id``, or its id if unmapped; flag ``remapped``."""
    id_map = materialize(id_map.select("region", "tenant_id", "new_id"), "id_map")
    mapped = join_tenants(df, table, id_map, "left")
    return mapped.withColumns(
        {
            output_col: F.coalesce("new_id", table.tenant_column),
            "remapped": F.col("new_id").isNotNull(),
        }
    ).drop("new_id")


def disabled_tenant_ids(tenants: DataFrame) -> DataFrame:
    """Return the ids that the tenants' settings rows are re-keyed to when disabled."""
    return tenants.withColumn(
        "tenant_id", F.expr(f"try_multiply(tenant_id, {DISABLE_FACTOR})")
    )


def soft_disable(settings: DataFrame, tenants: DataFrame) -> DataFrame:
    """Disable tenants by re-keying their settings rows so that lookups no longer match.

    Adds ``old_cfac_id`` and ``outcome``. A row is left unchanged if its id is not positive, or if
    the multiplied id would overflow or collide with an existing row.
    """
    key = SETTINGS.tenant_column
    colliding_ids = settings.filter(f"{key} % {DISABLE_FACTOR} = 0").selectExpr(
        "region", f"{key} DIV {DISABLE_FACTOR} AS tenant_id", "true AS taken"
    )
    outcome = first_match(
        {
            "refused_id": f"tenant_id <= 0 OR try_multiply(tenant_id, {DISABLE_FACTOR}) IS NULL",
            "refused_collision": "taken",
        },
        otherwise="disabled",
    )
    ids_to_disable = tenants.select("region", "tenant_id").distinct()
    outcomes = ids_to_disable.join(
        colliding_ids, ["region", "tenant_id"], "left"
    ).select("region", "tenant_id", outcome.alias("outcome"))
    joined = (
        join_tenants(settings, SETTINGS, outcomes, "left")
        .fillna({"outcome": "untouched"})
        .withColumn("old_cfac_id", F.col(key))
    )
    return update_where(
        joined, F.expr("outcome = 'disabled'"), {key: F.col(key) * DISABLE_FACTOR}
    )
