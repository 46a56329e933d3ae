"""Tests that table-driven migration scripts match a reference database, statement by statement."""

import duckdb
import pytest

from fleetkeeper.model import (
    MIGRATION_STEPS,
    PRODUCTION_REGIONS,
    REGIONS,
    TENANT_TABLES,
)
from fleetkeeper.queries.migrations import run_free_form_scripts
from tests.support import to_multiset, listed, side_row, user

KEYS = {table.name: table.key[1:] for table in TENANT_TABLES if table.schema_name}


class ReferenceRegion:
    """DuckDB reference for one region's tables. Writes are validated in a staging table first."""

    def __init__(self, data_dir, region):
        self.db = duckdb.connect()
        self.keys = {}
        self.required = {}
        self.defaults = {}
        self.source = f"FROM '{data_dir}/{{}}.parquet' WHERE region = '{region}'"
        catalog_sql = self.source.format("partitions_by_instance")
        self.listed = {
            f"{row[1]}.{row[0]}" for row in self.db.sql(catalog_sql).fetchall()
        }
        for name in self.listed:
            schema, table = name.split(".")
            side_table_filter = (
                f" AND schema_name = '{schema}' AND table_name = '{table}'"
            )
            is_standalone = schema == "configuration" and table in KEYS
            source_sql = self.source.format(
                table if is_standalone else "side_table_rows"
            ) + side_table_filter * (not is_standalone)
            self.db.sql(
                f"CREATE SCHEMA IF NOT EXISTS {schema}; CREATE TABLE {name} AS {source_sql}"
            )
            self.keys[name] = KEYS[table] if is_standalone else ["row_id"]
            self.required[name], self.defaults[name] = set(self.keys[name]), {}

    def one(self, sql):
        return self.db.sql(sql).fetchall()[0][0]

    def run(self, step):
        name = f"{step['schema_name']}.{step['table_name']}"
        operation = step["verb"]
        columns = {
            column["column_name"]: column for column in step["column_list"] or ()
        }
        if (name in self.listed) == (operation == "create_table"):
            return "table_exists" if name in self.listed else "missing_table", 0
        if operation == "create_table":
            columns_ddl = ", ".join(
                f"{n} {column['column_type']}" for n, column in columns.items()
            )
            self.db.sql(f"CREATE TABLE {name} ({columns_ddl})")
            self.listed.add(name)
            self.keys[name] = [n for n, column in columns.items() if column["in_key"]]
            self.required[name] = {
                n for n, c in columns.items() if c["in_key"] or c["not_null"]
            }
            self.defaults[name] = {
                n: column["value_sql"] for n, column in columns.items()
            }
        predicate = f"({step['where_sql'] or 'true'}) IS TRUE"
        matched_count = self.one(f"SELECT count(*) FROM {name} WHERE {predicate}")
        if operation in ("insert", "update", "modify_column"):
            return self.write(name, step, columns, predicate)
        if operation == "call" and step["procedure_name"] != "partition_by_tenant":
            return "invalid", 0
        if operation == "drop_table":
            self.listed.remove(name)
        if operation == "delete":
            self.db.sql(f"DELETE FROM {name} WHERE {predicate}")
        alter_clauses = {
            "add_column": "ADD {column_name} {column_type} DEFAULT {value_sql}",
            "rename_column": "RENAME {column_name} TO {new_name}",
            "drop_column": "DROP {column_name}",
        }
        for column in columns.values() if operation in alter_clauses else ():
            self.db.sql(
                f"ALTER TABLE {name} {alter_clauses[operation].format(**column)}"
            )
        return "applied", matched_count

    def write(self, name, step, columns, predicate):
        types = {row[0]: row[1] for row in self.db.sql(f"DESCRIBE {name}").fetchall()}
        if not columns.keys() <= types.keys():
            return "invalid", 0
        required, source_sql = self.required[name], f"{name} WHERE {predicate}"
        values = {n: n for n in types}
        if step["verb"] == "insert":
            source_sql = f"({step['query_sql']}) AS q({', '.join(columns)})"
            predicate = "false"
            values = {
                n: n if n in columns else self.defaults[name].get(n) or "NULL"
                for n in types
            }
        elif step["verb"] == "update":
            values |= {n: f"({column['value_sql']})" for n, column in columns.items()}
        else:
            types |= {n: column["column_type"] for n, column in columns.items()}
            required = required | {
                n for n, column in columns.items() if column["not_null"]
            }

        def build_violation_check(col_name):
            value = values[col_name]
            cast_value = f"try_cast({values[col_name]} AS {types[col_name]})"
            is_int_string = f"regexp_full_match({value}::TEXT, ' *[+-]?[0-9]+ *')"
            is_integral = f"if(typeof({value}) = 'VARCHAR', {is_int_string}, try_cast({value} AS DOUBLE) % 1 = 0)"
            is_castable = f"{cast_value} IS NOT NULL AND {is_integral if 'int' in types[col_name].lower() else 'true'}"
            return f"if({value} IS NULL, {col_name in required}, NOT ({is_castable}))"

        self.db.sql(f"""CREATE OR REPLACE TABLE result AS
            SELECT {", ".join(f"try_cast({values[n]} AS {types[n]}) AS {n}" for n in types)},
                   {" OR ".join(map(build_violation_check, types))} AS misfit FROM {source_sql};
            INSERT INTO result SELECT *, NULL FROM {name} WHERE NOT {predicate}""")
        is_duplicate_key = (
            f"count(*) OVER (PARTITION BY {', '.join(self.keys[name])}) > 1"
        )
        violations_sql = f"FROM result QUALIFY misfit OR {is_duplicate_key}"
        if violation_count := self.one(f"SELECT count(misfit) FROM ({violations_sql})"):
            return "violations", violation_count
        self.db.sql(
            f"CREATE OR REPLACE TABLE {name} AS SELECT * EXCLUDE (misfit) FROM result"
        )
        self.required[name] = required
        return "applied", self.one("SELECT count(misfit) FROM result")


def reference_report(data_dir):
    steps = duckdb.sql(f"FROM '{data_dir}/{MIGRATION_STEPS}.parquet' ORDER BY step_no")
    steps = [dict(zip(steps.columns, row)) for row in steps.fetchall()]
    for region in REGIONS:
        reference_db, report_rows = ReferenceRegion(data_dir, region), []
        for step in steps:
            if region in (
                *step["regions"],
                *PRODUCTION_REGIONS * ("ALL" in step["regions"]),
            ):
                try:
                    outcome = reference_db.run(step)
                except duckdb.BinderException:
                    outcome = "invalid", 0
                report_rows.append(
                    (region, step["script_name"], step["step_no"], *outcome)
                )
        failed_scripts = {row[1] for row in report_rows if row[3] != "applied"}
        yield from ((*row, row[1] not in failed_scripts) for row in report_rows)


def test_free_form_scripts_match_duckdb_reference(spark, sample_dir):
    expected = to_multiset(reference_report(sample_dir))
    assert len({row[3] for row in expected}) == 5
    assert to_multiset(run_free_form_scripts(spark, sample_dir)) == expected


def columns(*names, **fields):
    return {"column_list": [{"column_name": name} | fields for name in names]}


@pytest.fixture
def store_with(fleet):
    common_fields = {
        "script_name": "a.sql",
        "regions": ["US"],
        "schema_name": "configuration",
    }
    return lambda steps: fleet(
        partitions_by_instance=listed(["US"], "cfus_users", "notes"),
        cfus_users=[
            user("US", 1, user_id, login=login)
            for user_id, login in enumerate("77x9", 1)
        ],
        side_table_rows=[side_row("US", "notes", 1, cfac_id=1)],
        migration_steps=[
            {"step_no": step_no, "verb": operation, "table_name": table}
            | common_fields
            | fields
            for step_no, (operation, table, fields, *_) in enumerate(steps)
        ],
    ).open_store()
