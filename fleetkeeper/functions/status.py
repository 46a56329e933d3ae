"""Expressions for parsing replication status output and proxy node lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetkeeper.functions.columns import extract_number, null_if_empty


def parse_status_columns(text: Column | str) -> dict[str, Column]:
    """Parse thread states, lag in seconds and upstream host from ``Name: value`` status lines.

    The first occurrence of each field is used. Missing or empty values become null.
    """
    # Strip indentation so that each regex starts with a literal, which matches much faster.
    lines = F.regexp_replace(F.concat(F.lit("\n"), text), "\n +", "\n")

    def extract_field(name: str) -> Column:
        return F.btrim(F.regexp_extract(lines, f"\n{name}:([^\n]*)", 1), F.lit(" \t\r"))

    return {
        "io_running": null_if_empty(extract_field("Slave_IO_Running")),
        "sql_running": null_if_empty(extract_field("Slave_SQL_Running")),
        "lag_s": extract_number(
            extract_field("Seconds_Behind_Master"), r"\A(\d{1,18})\z"
        ),
        "upstream_host": null_if_empty(extract_field("Master_Host")),
    }


def node_host(node: Column) -> Column:
    """Extract the host from a ``[host]:port`` node address."""
    return F.translate(F.substring_index(node, ":", 1), "[]", "")


def extract_node_hosts(nodes: Column) -> Column:
    """Convert a comma-separated node list to a comma-separated list of its non-empty hosts."""
    return F.array_join(
        F.array_remove(F.transform(F.split(nodes, ","), node_host), ""), ","
    )
