"""Tests for reading SQL dumps and directories of text files."""

from datetime import date

import pytest

from fleetkeeper.errors import InvalidRequestError
from fleetkeeper.model import LOG_LINES
from fleetkeeper.plans.alter import alter_tables
from fleetkeeper.queries import load_sql
from fleetkeeper.sources.snapshot import Snapshot
from fleetkeeper.sources.text_files import read_bundle_files
from tests.support import to_multiset, session_settings, user


def bundle(account_name, values_sql, manifest_count):
    statement = f"REPLACE INTO `t` (`cfus_login`, `cfus_cfac_id`, `cfus_id`) VALUES {values_sql};"
    files = {
        f"{account_name}.sh": [""],
        "a.sql": [""],
        "b.sql": [""],
        "configuration.cfus_users.sql": [statement],
        "manifest.csv": ["a,0", "b,0", f"configuration.cfus_users,{manifest_count}"],
    }
    return [
        {
            "region": "EU",
            "account_name": account_name,
            "file_name": file,
            "line_no": n,
            "line_text": text,
        }
        for file, lines in files.items()
        for n, text in enumerate(lines, 1)
    ]


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    lines = [f"line {number}\r" if number % 7 else "" for number in range(3000)]
    for host in ("db+1 é%", "db2"):
        (tmp_path / LOG_LINES / host).mkdir(parents=True)
        (tmp_path / LOG_LINES / host / "monitor.log").write_bytes(
            "\n".join(lines).encode()
        )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4000"}):
        actual = to_multiset(Snapshot(spark, str(tmp_path)).read(LOG_LINES))
    assert actual == to_multiset(
        (host, "monitor", *line)
        for host in ("db+1 é%", "db2")
        for line in enumerate(lines, 1)
    )


def test_missing_bundle_directory_raises(spark, tmp_path):
    with pytest.raises(InvalidRequestError, match="no folder"):
        read_bundle_files(spark, str(tmp_path / "absent"))
