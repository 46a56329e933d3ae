"""Masking rules that sanitize copies of tenant data, and audits of the data left unmasked.

A rule uses the table and column names from when the policy was written. It still applies after the
table is moved out of the stacked table, and it matches prefixed columns, renamed columns and
columns tagged as equivalent. Schema migrations therefore require no policy changes.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import KW_ONLY, dataclass, replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from fleetkeeper.functions.columns import is_true, known_as, quoted
from fleetkeeper.model import (
    CONTACT_TABLES,
    SERVER_SETTINGS,
    SETTINGS,
    SIDE_ROWS,
    USERS,
    WEBHOOK_TABLES,
    TenantTable,
)
from fleetkeeper.operators.catalog import prefixed_column_name
from fleetkeeper.operators.frames import create_literal_df, union_all
from fleetkeeper.operators.keyed import update_where
from fleetkeeper.operators.tenants import flag_tenants


@dataclass(frozen=True)
class Rule(ABC):
    """An idempotent masking rule for a table, or for one ``side_table`` of the stacked table."""

    name: str
    table: TenantTable
    _: KW_ONLY
    side_table: str | None = None

    def sees(self) -> Column:
        """Return a predicate matching rows in the rule's target table."""
        is_stacked = self.side_table and not self.table.schema_name
        return F.col("table_name") == self.side_table if is_stacked else F.lit(True)

    def on(self, schema: StructType) -> list[Rule]:
        """Resolve to one rule per matching column, or none if the rule doesn't fit the schema."""
        return [self]

    def changes(self) -> Column:
        """Return a predicate matching rows that the rule would update or delete."""
        return self.sees()

    def leaks(self) -> Column:
        """Return a predicate matching rows that still expose data the rule should mask."""
        return self.changes()

    @abstractmethod
    def apply(self, rows: DataFrame, scope: Column) -> DataFrame:
        """Apply the rule to rows where ``scope`` is true."""


@dataclass(frozen=True)
class ColumnRule(Rule):
    """A masking rule for a string column."""

    column: str

    def on(self, schema: StructType) -> list[Rule]:
        return [
            replace(self, column=name)
            for name in self._texts_known_as(schema, self.column)
        ]

    def _texts_known_as(self, schema: StructType, name: str) -> list[str]:
        cols = known_as(schema, name, prefixed_column_name(self.side_table or "", name))
        return (
            cols
            if all(isinstance(schema[col].dataType, StringType) for col in cols)
            else []
        )


@dataclass(frozen=True)
class Overwrite(ColumnRule):
    """Replace a column's values, including nulls, with a constant."""

    value: str

    def changes(self) -> Column:
        return self.sees() & ~F.col(quoted(self.column)).eqNullSafe(self.value)

    def leaks(self) -> Column:
        return self.changes() & (F.col(quoted(self.column)) != "")

    def apply(self, rows: DataFrame, scope: Column) -> DataFrame:
        return update_where(
            rows, scope & self.changes(), {self.column: F.lit(self.value)}
        )


@dataclass(frozen=True)
class OverwriteSetting(Overwrite):
    """Overwrite the value for one key in a key-value table."""

    key_column: str
    key: str

    def on(self, schema: StructType) -> list[Rule]:
        key_columns = self._texts_known_as(schema, self.key_column)
        return [
            replace(rule, key_column=col)
            for rule in super().on(schema)
            for col in key_columns
        ]

    def changes(self) -> Column:
        return super().changes() & (F.col(self.key_column) == self.key)


@dataclass(frozen=True)
class AppendSuffix(ColumnRule):
    """Append a suffix to non-empty values that don't already end with it."""

    suffix: str

    def changes(self) -> Column:
        value = F.col(quoted(self.column))
        return self.sees() & (value != "") & ~value.endswith(self.suffix)

    def apply(self, rows: DataFrame, scope: Column) -> DataFrame:
        suffixed = F.concat(quoted(self.column), F.lit(self.suffix))
        return update_where(rows, scope & self.changes(), {self.column: suffixed})


@dataclass(frozen=True)
class RemoveRows(Rule):
    """Delete all in-scope rows from a table."""

    def apply(self, rows: DataFrame, scope: Column) -> DataFrame:
        return rows.filter(~is_true(scope & self.sees()))


USER_EMAIL = Overwrite("cfus_email", USERS, "cfus_email", "masked@example.com")
USER_PASSWORD = Overwrite("cfus_password", USERS, "cfus_password", "LOCKED")
INTEGRATION = Overwrite(
    "cfas_integration_type", SETTINGS, "cfas_integration_type", "NONE"
)
CONTACT_EMAILS = tuple(
    AppendSuffix(name, SIDE_ROWS, "email", "_stage", side_table=name)
    for name in CONTACT_TABLES
)
WEBHOOK_SECRET = OverwriteSetting(
    SERVER_SETTINGS,
    SIDE_ROWS,
    column="setting_value",
    value="",
    key_column="setting_key",
    key="webhook.auth.key",
    side_table=SERVER_SETTINGS,
)
WEBHOOKS = tuple(
    RemoveRows(name, SIDE_ROWS, side_table=name) for name in WEBHOOK_TABLES
)

# Prevent a tenant copy from contacting real people. TENANT_POLICY also disables integrations.
PEOPLE_POLICY = (USER_EMAIL, USER_PASSWORD, *CONTACT_EMAILS)
TENANT_POLICY = (*PEOPLE_POLICY, INTEGRATION)
# A full region copy also needs its region-level secret and webhooks cleared.
STAGING_POLICY = (*TENANT_POLICY, WEBHOOK_SECRET, *WEBHOOKS)

LEAK_KINDS = {
    "user_emails": (USER_EMAIL,),
    "user_passwords": (USER_PASSWORD,),
    "contact_emails": CONTACT_EMAILS,
    "integrations": (INTEGRATION,),
    "webhook_rows": WEBHOOKS,
}


def rules_for(table: TenantTable, policy: Iterable[Rule]) -> list[Rule]:
    """Return the rules for a stored table, including those that target it as a side table."""
    return [
        replace(rule, table=table)
        for rule in policy
        if rule.table.name == table.name or rule.side_table == table.table_name
    ]


def mask(rows: DataFrame, rules: Iterable[Rule], scope: Column) -> DataFrame:
    """Apply one table's rules to the rows in ``scope``, in a single pass without a shuffle.

    Rules with no matching column are skipped, since the rows may come from another side table
    or region. Jobs validate their policy against the in-scope tables beforehand.
    """
    for rule in _resolve_rules(rows, rules):
        rows = rule.apply(rows, scope)
    return rows


def mask_tenants(
    rows: DataFrame, table: TenantTable, policy: Iterable[Rule], tenants: DataFrame
) -> DataFrame:
    """Apply the policy's rules for ``table`` to the given tenants only."""
    rules = rules_for(table, policy)
    if not rules:
        return rows
    flagged = flag_tenants(rows, table, tenants, "_in_scope")
    return mask(flagged, rules, F.col("_in_scope")).drop("_in_scope")


def is_covered_by(rules: Iterable[Rule]) -> Column:
    return _any_true(rule.sees() for rule in rules)


def would_change(rows: DataFrame, rules: Iterable[Rule]) -> Column:
    return _any_true(rule.changes() for rule in _resolve_rules(rows, rules))


def policy_effect(
    tables: Iterable[tuple[TenantTable, DataFrame]],
    policy: Sequence[Rule],
    regions: Sequence[str],
) -> DataFrame:
    """Count ``rows_seen`` and ``rows_changed`` per region and rule, including zero counts."""
    effect_dfs = []
    for table, rows in tables:
        effects = [
            F.struct(
                F.lit(rule.name).alias("rule_name"),
                rule.sees().alias("seen"),
                would_change(rows, [rule]).alias("changed"),
            )
            for rule in rules_for(table, policy)
        ]
        in_scope = rows.filter(F.col("region").isin(*regions))
        effect_dfs.append(in_scope.select("region", F.inline(F.array(*effects))))
    keys = [(region, rule.name) for region in regions for rule in policy]
    keys_df = create_literal_df(
        effect_dfs[0].sparkSession, keys, "region string, rule_name string"
    )
    return (
        union_all([*effect_dfs, keys_df])
        .groupBy("region", "rule_name")
        .agg(
            F.expr("count_if(seen) AS rows_seen"),
            F.expr("count_if(changed) AS rows_changed"),
        )
    )


def audit_unmasked_values(
    tables: Mapping[TenantTable, DataFrame],
    regions: Sequence[str],
    kinds: Mapping[str, Sequence[Rule]] = LEAK_KINDS,
) -> DataFrame:
    """Count the unmasked values of each kind per tenant in ``regions``."""
    findings = []
    for table, rows in tables.items():
        leak_flags = {
            kind: _any_true(
                rule.leaks() for rule in _resolve_rules(rows, rules_for(table, rules))
            )
            for kind, rules in kinds.items()
            if rules_for(table, rules)
        }
        findings.append(
            rows.filter(
                F.col("region").isin(*regions) & F.col(table.tenant_column).isNotNull()
            )
            .withColumns(leak_flags)
            .filter(" OR ".join(leak_flags))
            .selectExpr("region", f"{table.tenant_column} AS tenant_id", *leak_flags)
        )
    return (
        union_all(findings)
        .groupBy("region", "tenant_id")
        .agg(*[F.expr(f"count_if({kind}) AS {kind}") for kind in kinds])
    )


def _resolve_rules(rows: DataFrame, rules: Iterable[Rule]) -> list[Rule]:
    return [resolved for rule in rules for resolved in rule.on(rows.schema)]


def _any_true(conditions: Iterable[Column]) -> Column:
    conditions = list(conditions)
    return is_true(reduce(or_, conditions)) if conditions else F.lit(False)
