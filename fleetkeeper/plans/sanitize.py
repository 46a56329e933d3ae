"""Sanitize stored regions for use in staging."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import partial
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetkeeper.errors import InvalidRequestError
from fleetkeeper.model import REGIONS, SIDE_ROWS, WEBHOOK_TABLES, TenantTable
from fleetkeeper.operators.frames import create_literal_df
from fleetkeeper.operators.masking import (
    STAGING_POLICY,
    WEBHOOK_SECRET,
    Rule,
    mask,
    policy_effect,
    rules_for,
)
from fleetkeeper.session import run_in_parallel
from fleetkeeper.sources.catalog import find_standalone_tables
from fleetkeeper.sources.layout import MISSING_TABLE_SCHEMA
from fleetkeeper.sources.store import Draft, TableStore, Version


def sanitize(
    store: TableStore, regions: Sequence[str], policy: Sequence[Rule] = STAGING_POLICY
) -> DataFrame:
    """Apply a masking policy to all rows in ``regions`` and report each rule's effect per region.

    ``regions`` has no default, because a region masked by mistake can't be restored from its rows.
    The regions' partitions are rewritten, so no file in the new version retains a replaced value.
    If a rule can't be applied to one of their tables, nothing changes.
    """
    if not regions:
        raise InvalidRequestError("name the regions to sanitize")
    in_scope = F.col("region").isin(*regions)
    with store.draft() as draft:
        for error in find_policy_errors(draft, policy, regions).values():
            raise InvalidRequestError(error)
        tables = covered_tables(draft, policy)
        original_parts = [
            (table, df) for table in tables for df in draft.parts(table.name)
        ]

        def mask_table(table: TenantTable) -> None:
            apply_mask = partial(mask, rules=rules_for(table, policy), scope=in_scope)
            draft.rewrite(
                table.name, apply_mask, touching=_create_regions_df(draft, regions)
            )

        run_in_parallel(store.spark, [partial(mask_table, table) for table in tables])
    return policy_effect(original_parts, policy, regions)


def covered_tables(version: Version, policy: Iterable[Rule]) -> list[TenantTable]:
    """Return the stored tables, stacked or standalone, that the policy applies to."""
    tables = {}
    for rule in policy:
        standalone_tables = (
            find_standalone_tables(version, rule.side_table) if rule.side_table else []
        )
        tables |= dict.fromkeys([rule.table, *standalone_tables])
    return list(tables)


def find_policy_errors(
    version: Version, policy: Sequence[Rule], regions: Iterable[str] = REGIONS
) -> dict[str, str]:
    """Return an error message for each region where a table has no string column for a rule."""
    errors = {}
    for table, region in product(covered_tables(version, policy), regions):
        for rule in rules_for(table, policy):
            for schema in version.layout(table.name).schemas(
                {"region": region} | _rule_scope(rule)
            ):
                if schema.names != MISSING_TABLE_SCHEMA.names and not rule.on(schema):
                    errors[region] = (
                        f"the rule {rule.name} doesn't fit {table.name} in {region}"
                    )
    return errors


def require_policy(
    version: Version, policy: Sequence[Rule], moves: DataFrame, *region_columns: str
) -> None:
    """Raise if the policy can't be applied to a region in a masked move's ``region_columns``."""
    if errors := find_policy_errors(version, policy):
        regions = moves.filter("mask").select(
            F.explode(F.array(*region_columns)).alias("region")
        )
        if invalid_row := regions.filter(F.col("region").isin(list(errors))).first():
            raise InvalidRequestError(errors[invalid_row.region])


def truncate_side_tables(
    draft: Draft, table_names: Sequence[str], regions: Sequence[str]
) -> None:
    """Truncate side tables in ``regions`` by detaching their folders. Schemas are preserved."""
    scopes = [
        {"region": region, "table_name": name}
        for name in table_names
        for region in regions
    ]
    if scopes:
        draft.truncate(SIDE_ROWS.name, *scopes)
        for standalone_table in (
            table
            for name in table_names
            for table in find_standalone_tables(draft, name)
        ):
            draft.truncate(
                standalone_table.name, *({"region": region} for region in regions)
            )


def disconnect_webhooks(draft: Draft, regions: Sequence[str]) -> None:
    """Clear the regions' webhook secret and truncate their webhook tables, at the file level."""
    if regions:
        for error in find_policy_errors(draft, [WEBHOOK_SECRET], regions).values():
            raise InvalidRequestError(error)
        truncate_side_tables(draft, WEBHOOK_TABLES, regions)
        in_scope = F.col("region").isin(*regions)
        regions_df = _create_regions_df(draft, regions)
        for table in covered_tables(draft, [WEBHOOK_SECRET]):
            (rule,) = rules_for(table, [WEBHOOK_SECRET])
            clear_secret = partial(mask, rules=[rule], scope=in_scope)
            draft.rewrite_scope(
                table.name, clear_secret, regions_df, **_rule_scope(rule)
            )


def _rule_scope(rule: Rule) -> dict[str, str]:
    return (
        {"table_name": rule.side_table}
        if rule.table == SIDE_ROWS and rule.side_table
        else {}
    )


def _create_regions_df(draft: Draft, regions: Sequence[str]) -> DataFrame:
    return create_literal_df(draft.spark, zip(regions), "region string")
