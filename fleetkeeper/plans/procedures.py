"""Procedures that migration scripts can call."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fleetkeeper.model import REGISTRY
from fleetkeeper.operators.frames import lookup
from fleetkeeper.plans.workspace import RegionTables


def purge_orphans(df: DataFrame, tables: RegionTables, tenant_column: str) -> DataFrame:
    """Keep only the rows whose tenant is registered in their region."""
    join_keys = {"region": "region", tenant_column: "partition_id"}
    return lookup(df, tables.read(REGISTRY), join_keys, "left_semi")
