"""Mirror tenants from their source by deleting rows that exist only at the destination.

A regular load only upserts, so a refreshed staging copy would retain rows deleted in production,
and a keyless table would contain both the old and new versions of an updated row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetkeeper.model import BY_GUID, REGISTRY, TENANT_GUID, TenantTable
from fleetkeeper.operators.catalog import TABLE_ID
from fleetkeeper.operators.frames import lookup
from fleetkeeper.operators.tenants import join_tenants
from fleetkeeper.session import materialize
from fleetkeeper.sources.catalog import ActiveTables
from fleetkeeper.sources.store import Version

_TENANT_ID_KEY = ["region", "tenant_id"]
_TENANT_GUID_KEY = ["region", TENANT_GUID]


class MirrorDeleteScope:
    """The existing rows to delete when mirroring, whether or not incoming rows replace them.

    ``datasets`` lists the fully transferred tables: the destination's ``region``, ``schema_name``
    and ``table_name``, with the tenant's ``dst_id`` and ``tenant_guid``. Other tables and tenants
    are out of scope, as are rows keyed by a GUID shared with a tenant that is not being mirrored.
    """

    def __init__(self, destination: Version, datasets: DataFrame):
        datasets = datasets.selectExpr(*TABLE_ID, "dst_id AS tenant_id", TENANT_GUID)
        registered = destination.read(REGISTRY).selectExpr(
            "region", "partition_id AS tenant_id"
        )
        other_tenants = lookup(
            registered,
            datasets.select(_TENANT_ID_KEY).distinct(),
            _TENANT_ID_KEY,
            "left_anti",
        )
        guids = (
            ActiveTables(destination)
            .with_guids(other_tenants)
            .filter(f"{TENANT_GUID} IS NOT NULL")
        )
        shared_guids = guids.selectExpr(*_TENANT_GUID_KEY, "true AS shared").distinct()
        self._datasets = materialize(
            lookup(datasets, shared_guids, _TENANT_GUID_KEY), "datasets"
        )

    def covered(self, table: TenantTable, rows: DataFrame) -> DataFrame:
        return self._joined(table, rows, "left_semi")

    def spared(self, table: TenantTable, rows: DataFrame) -> DataFrame:
        return self._joined(table, rows, "left_anti")

    def _joined(self, table: TenantTable, rows: DataFrame, how: str) -> DataFrame:
        if not table.schema_name:
            join_keys = {name: name for name in TABLE_ID} | {
                table.tenant_column: "tenant_id"
            }
            return lookup(
                rows, self._datasets.select(*join_keys.values()), join_keys, how
            )
        datasets = self._datasets.filter(F.col("schema_name") == table.schema_name)
        datasets = datasets.filter(F.col("table_name") == table.table_name)
        datasets = (
            datasets.filter("shared IS NULL")
            if table.tenant_key == BY_GUID
            else datasets
        )
        return join_tenants(rows, table, datasets.select(table.tenant_identity), how)
