"""Generate a small random fleet dataset that respects table keys and is full of edge cases.

All names, addresses, passwords and malformed strings in this module are synthetic test data.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

from fleetkeeper.model import CONTACT_TABLES, REGIONS, WEBHOOK_TABLES
from tests.support import (
    change,
    host,
    line_item,
    log_line,
    request,
    make_settings_row,
    side_row,
    make_registry_row,
    user,
)

EDGE_CASE_REGIONS = [*REGIONS * 5, "us", "US ", "", "a/b=%é*+", "STAGE-TS"]
NAMES = [f"n{number}" for number in range(40)] + [
    "N1",
    "n1 ",
    "",
    "é",
    "\U0001f600",
    "\uffee",
    "a'b",
    "%s",
]
TENANT_IDS = [*range(-2, 45), 3_000_000, 7_000_000, 2148, 2**31, 10**13]
TEXTS = [
    None,
    "",
    " ",
    "x",
    "NULL",
    "a'b\"c",
    "\\",
    "\\n",
    "\\\\B",
    "1\n2\r\n",
    "\0\x1a",
    "),(",
    "é\U0001f600\t",
]
EMAILS = [
    None,
    "",
    " ",
    "a@example.com",
    "a_stage",
    "a_STAGE",
    "a_stage ",
    "masked@example.com",
]
TERMS = [
    None,
    "",
    "12",
    " 18",
    "012 ",
    "+3",
    "-0",
    "12.5",
    "1e2",
    "\t1",
    "1\n",
    "2147483648",
    "٣",
]
PRICES = [None, *map(Decimal, ["0.00", "0.50", "-3.00", "-0.01", "999999999999.99"])]
FLAGS = [None, "", "N", "n", "Y", "Y", "y"]
BOOLEANS = [None, True, False]
SCRIPTS = [
    None,
    "a.sql",
    "b.sql",
    "c.sql",
    "A.SQL",
    "a.sql ",
    "raise_prices.sql",
    "fill_quantity.sql",
]
LOGINS = [None, "", "ann", "Ann", "bob", "bob ", "cy", "dee"]
SIDE_TABLES = [
    *[
        ("configuration", name)
        for name in ("cfac_accounts", "cfim_import_settings", "cftm_scratch_rows")
    ],
    *[("portal", name) for name in CONTACT_TABLES],
    *[("openapi", name) for name in WEBHOOK_TABLES],
    ("configuration", "cfco_contacts"),
    ("configuration", "abc"),
]
HOST_NAMES = [f"db{number}" for number in range(14)]
# The first range hits New York's DST gap; the others span a year boundary and the training cutoff.
BASE_TIMESTAMPS = [
    datetime(2024, 3, 10, 1, 55),
    datetime(2024, 12, 29, 23, 50),
    datetime(2025, 1, 5, 23, 50),
]
INVALID_TIMESTAMPS = [
    "2025-02-30 10:00:00",
    "2025-01-01 24:00:00",
    "2025-01-01 23:59:60",
    "2025-1-1 1:00:00",
]

DUMP_COLUMNS = {
    "cfas_account_settings": {
        "cfas_cfac_id": "id",
        "cfas_instance_url": "text",
        "cfas_enable_open_api": "flag",
    },
    "cfus_users": {
        "cfus_id": "id",
        "cfus_cfac_id": "id",
        "cfus_login": "text",
        "cfus_active": "flag",
    },
    "uvli_line_items": {
        "uvli_id": "id",
        "uvli_cfac_id": "id",
        "uvli_quantity": "count",
        "uvli_price": "price",
        "uvli_mdpi_disable_rounding": "flag",
        "uvli_note": "text",
        "uvli_updated_at": "time",
    },
}
LITERALS = {
    "id": ["1", "2", "03", "-1", "4"],
    "count": ["0", "-2147483648", "NULL"],
    "price": ["1", "-0.5", "000999999999999.99", "NULL"],
    "flag": ["0", "1", "NULL"],
    "text": [
        "''",
        "'NULL'",
        "NULL",
        r"'a\'),(b'",
        r"'\\n\n\r\0\Z\B\t\\'",
        "' é\U0001f600\n\\\n'",
    ],
    "time": ["'2024-03-10 02:30:00'", "'1500-01-01 00:00:00.5'", "NULL"],
}
EDGE_CASE_LITERALS = [
    *[
        "NULL",
        "2",
        "1.0",
        "1.234",
        "'1'",
        "2147483648",
        "9223372036854775808",
        "1000000000000",
    ],
    *["'0000-00-00 00:00:00'", "'2025-01-01 00:00:00.1234567'", "'2025-01-01'"],
    *[f"'{timestamp}'" for timestamp in INVALID_TIMESTAMPS],
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    gen = FleetDataGenerator(seed)
    return {
        "accounts_partitions": gen.unique(
            gen.registry_row, 150, "region", "account_name"
        ),
        "partitions_by_instance": gen.catalog(),
        "cfas_account_settings": gen.unique(
            gen.settings, 400, "region", "cfas_cfac_id"
        ),
        "cfus_users": gen.unique(gen.user, 700, "region", "cfus_cfac_id", "cfus_id"),
        "uvli_line_items": gen.unique(
            gen.line_item, 1200, "region", "uvli_cfac_id", "uvli_id"
        ),
        "side_table_rows": gen.unique(
            gen.side_row, 2000, "region", "table_name", "row_id"
        ),
        "uvli_changes": gen.repeated(gen.change, 500),
        "job_requests": gen.repeated(gen.request, 1500),
        "dump_lines": gen.dump_lines(),
        "db_hosts": gen.hosts(),
        "host_probes": gen.repeated(gen.probe, 2500),
        "log_lines": gen.repeated(gen.log_line, 2500),
    }


class FleetDataGenerator(Random):
    def unique(self, row_factory, count: int, *key: str) -> list[dict]:
        rows = (row_factory() for _ in range(count))
        return list({tuple(row[name] for name in key): row for row in rows}.values())

    def repeated(self, row_factory, count: int) -> list[dict]:
        """Generate rows with sparse IDs, add 10% duplicates and randomize the order."""
        rows = [row_factory(i * 97 - 500) for i in range(count)]
        rows += self.choices(rows, k=count // 10)
        return self.sample(rows, len(rows))

    def mostly(self, default, *edge_cases):
        return default if self.random() < 0.88 else self.choice(edge_cases)

    def place(self) -> tuple[str, int]:
        return self.choice(EDGE_CASE_REGIONS), self.choice(TENANT_IDS)

    def moment(self) -> datetime:
        return self.choice(BASE_TIMESTAMPS) + timedelta(
            seconds=self.randrange(80) * 30 + self.mostly(0, 0.25)
        )

    def stamp(self) -> str:
        return self.mostly(f"{self.moment():%Y-%m-%d %H:%M:%S}", *INVALID_TIMESTAMPS)

    def torn(self, text: str) -> str:
        return self.mostly(
            text,
            text[: self.randrange(len(text) + 1)],
            text + " ",
            text + "\n",
            " " + text,
        )

    def registry_row(self) -> dict:
        name, (region, tenant_id) = self.choice(NAMES), self.place()
        default_id = TENANT_IDS[-1 - NAMES.index(name)]
        return make_registry_row(name, region, self.mostly(default_id, tenant_id)) | {
            "transferred": self.choice(BOOLEANS)
        }

    def catalog(self) -> list[dict]:
        tables = [*SIDE_TABLES, *[("configuration", name) for name in DUMP_COLUMNS]]
        skip_flags = dict.fromkeys(tables, False) | {
            self.choice(tables): self.choice([True, None])
        }
        return [
            {
                "region": region,
                "schema_name": table[0],
                "table_name": table[1],
                "skip_table": (
                    self.choice(BOOLEANS)
                    if region in ("TS", "us")
                    else skip_flags[table]
                ),
            }
            for region in [*REGIONS[:-1], self.mostly(REGIONS[-1], "US "), "us"]
            for table in tables
        ]

    def settings(self) -> dict:
        return make_settings_row(
            *self.place(),
            instance_url=self.choice(TEXTS),
            integration_type=self.choice([None, "", "NONE", "none", "CRM"]),
            enable_open_api=self.choice(BOOLEANS),
        )

    def user(self) -> dict:
        return user(
            *self.place(),
            self.randrange(4),
            login=self.choice(LOGINS[:-1]),
            name=self.mostly(None, *TEXTS),
            email=self.choice(EMAILS),
            password=self.choice([None, "", "LOCKED", "not-a-real-hash"]),
            support=self.mostly(False, True, None),
            active=self.choice(BOOLEANS),
        )

    def line_item(self) -> dict:
        return line_item(
            *self.place(),
            self.randrange(-1, 5),
            quote_id=self.mostly(1, 2, None),
            sku=self.mostly("sku", *TEXTS),
            quantity=self.mostly(1, None, -(2**31)),
            price=self.mostly(Decimal(1), *PRICES),
            term=self.mostly("12", *TERMS),
            mdpi_disable_rounding=self.mostly(False, True, None),
            note=self.mostly(None, *TEXTS, "it's a \\ long note\n" * 1500),
            updated_at=self.mostly(
                None, self.moment(), datetime(2024, 3, 10, 2, 30, 0, 500)
            ),
        )

    def change(self, seq: int) -> dict:
        op = self.choice(["insert", "update", "delete", "DELETE"])
        return change(seq, op, self.line_item()) | {"changed_at": self.moment()}

    def side_row(self) -> dict:
        (region, tenant_id), row_id = self.place(), self.randrange(150)
        random_value = self.random()
        if random_value < 0.02:
            script = self.choice(SCRIPTS)
            applied_at = self.mostly(self.moment(), None)
            return side_row(
                region,
                "schema_changes",
                row_id,
                "db_manager",
                script_name=script,
                last_applied=applied_at,
            )
        if random_value < 0.05:
            key = self.choice(
                [None, "webhook.auth.key", "webhook.auth.key2", "WEBHOOK.AUTH.KEY"]
            )
            return side_row(
                region,
                "cfss_server_settings",
                row_id,
                setting_key=key,
                setting_value=self.choice(TEXTS),
            )
        if random_value < 0.25:
            message = (
                f"Account {self.choice(NAMES)}, old_cfac_id={self.randrange(8)} transfered from "
                f"{self.choice(EDGE_CASE_REGIONS)} to {region} as new_cfac_id=0{self.randrange(8)}"
            )
            logged_at = self.mostly(self.moment(), None, BASE_TIMESTAMPS[1])
            return side_row(
                region,
                "log_messages",
                row_id,
                "db_manager",
                log_msg=self.torn(message),
                msg_date=logged_at,
            )
        schema, table = self.choice(SIDE_TABLES)
        nullable_tenant_id = self.mostly(tenant_id, None)
        return side_row(
            region,
            table,
            tenant_id + row_id % 2,
            schema,
            cfac_id=nullable_tenant_id,
            email=self.choice(EMAILS),
        )

    def request(self, request_id: int) -> dict:
        job = self.choice(
            ["transfer_v1", "transfer_v2"] * 4
            + ["import_folder", "support_users", "migrate", "other"]
        )
        return request(
            request_id,
            job,
            self.mostly(self.choice(EDGE_CASE_REGIONS), None, "ALL"),
            requested_at=self.moment(),
            dst_region=self.mostly(self.choice(EDGE_CASE_REGIONS), None),
            account_name=self.mostly(self.choice(NAMES), None),
            disable_on_source=self.mostly(self.choice(FLAGS), "yes", "Y "),
            rewrite_in_destination=self.choice(FLAGS),
            impersonate_emails=self.choice(FLAGS),
            dry_run=self.mostly("No", "Yes", "no", *FLAGS),
            folder=self.choice(TEXTS),
            new_users=self.login_list(),
            inactivate_users=self.login_list(),
            ddl_steps=self.mostly(
                [self.ddl_step() for _ in range(self.randrange(4))], None
            ),
        )

    def login_list(self) -> str | None:
        return self.mostly(
            ",".join(self.choices(LOGINS[1:] + ["\tcy"], k=self.randrange(3))), None
        )

    def ddl_step(self) -> dict | None:
        schema, table = self.mostly(
            self.choice(SIDE_TABLES), (None, None), ("portal", "abc")
        )
        verb = self.choice(
            [
                None,
                "create_table",
                "drop_table",
                "alter_table",
                "create_index",
                "insert",
            ]
        )
        step = {
            "script_name": self.choice(SCRIPTS),
            "verb": verb,
            "schema_name": schema,
            "table_name": table,
        }
        return self.mostly(step, None)

    def dump_lines(self) -> list[dict]:
        return [
            {
                "region": region,
                "account_name": name,
                "file_name": file_name,
                "line_no": line_no,
                "line_text": text,
            }
            for name, region in zip(
                NAMES, self.choices(EDGE_CASE_REGIONS, k=len(NAMES)), strict=True
            )
            for file_name, lines in self.bundle(name).items()
            for line_no, text in enumerate(lines, 1)
        ]

    def bundle(self, account_name: str) -> dict[str, list[str]]:
        files = {
            f"{account_name}.sh": ["#!/bin/sh"],
            "manifest.csv": ["a,b,1", ",1", "configuration.cfus_users,99"],
        }
        for table in DUMP_COLUMNS:
            row_counts = [self.randint(1, 4) for _ in range(self.randrange(4))]
            base_statement = self.statement(table, 2)
            noise_lines = [
                "",
                "  ",
                "\t",
                "-- note",
                "/* x */",
                base_statement[:-1],
                base_statement + "\n",
                base_statement.replace(",", ", "),
            ]
            lines = [self.statement(table, row_count) for row_count in row_counts]
            files[f"configuration.{table}.sql"] = [self.choice(noise_lines), *lines]
            files["manifest.csv"].append(f"configuration.{table},{sum(row_counts)}")
        files.pop(self.mostly(None, *files), None)
        return files | self.mostly(
            {}, {".sql": [""]}, {"a.b.c.sql": ["REPLACE"]}, {"x..sql": [""]}
        )

    def statement(self, table: str, row_count: int) -> str:
        columns = [
            column for column in DUMP_COLUMNS[table].items() if self.mostly(True, False)
        ]
        columns += (
            self.mostly([], [("region", "text")], columns[:1])
            if columns
            else [("x", "id")]
        )
        self.shuffle(columns)

        def generate_tuple() -> str:
            literals = [
                self.mostly(self.choice(LITERALS[kind]), *EDGE_CASE_LITERALS)
                for _, kind in columns
            ]
            return (
                f"({','.join(self.mostly(literals, literals[:1], [*literals, '1']))})"
            )

        column_list = ", ".join(f"`{name}`" for name, _ in columns)
        return f"REPLACE INTO `t` ({column_list}) VALUES {','.join(generate_tuple() for _ in range(row_count))};"

    def hosts(self) -> list[dict]:
        roles = ["primary", "replica", "replica", "replica", "proxy"]
        cluster_hosts = [
            host(name, self.choice(roles), self.randrange(3), self.choice(["c1", "c2"]))
            for name in HOST_NAMES[:-3]
        ]
        standalone_hosts = [
            host(HOST_NAMES[-3], "primary", 0, "c3"),
            host(HOST_NAMES[-2], "monitor", 0, "c4"),
        ]
        return [*cluster_hosts, *standalone_hosts, host("spare", "replica", 9)]

    def probe(self, probe_id: int) -> dict:
        probed_at = self.moment()
        delay = timedelta(seconds=self.choice([-5, 0, 30, 599, 600, 600.5, 90000]))
        return {
            "probe_id": probe_id,
            "sweep_id": self.randrange(80),
            "probed_at": probed_at,
            "received_at": probed_at + delay,
            "host": self.choice(HOST_NAMES),
            "port_open": self.mostly(True, False),
            "admin_port_open": self.choice(BOOLEANS),
            "replica_hosts": self.choice(
                [None, [], [], [], [None], ["a", None], ["a", "a", "b"]]
            ),
            "status_text": self.mostly(self.torn(self.status()), None, ""),
        }

    def status(self) -> str:
        lag = self.choice([0, 5, 10, 11, 50, 99, 100, 300, 3600, 3601])
        lines = [
            "Slave_SQL_Running_State: No",
            "Last_Error: Slave_IO_Running: No\rMaster_Host: nowhere",
            f"Master_Host: {self.mostly(self.choice(HOST_NAMES), '', 'gone')}",
            f"Slave_IO_Running:{self.mostly(' Yes', ' yes', 'Yes', ' Connecting', '')}",
            f"Slave_SQL_Running: {self.mostly('Yes', 'No', 'Yes Yes')}\t",
            f"Seconds_Behind_Master: {self.mostly(lag, 'NULL', '-1', '007', '9' * 17, '9' * 19)}",
        ]
        lines = self.sample(lines, len(lines)) + self.mostly(
            [], ["Seconds_Behind_Master: 1"]
        )
        return self.choice(["\n", "\r\n"]).join(
            self.mostly("   ", "", "", "\t") + line for line in lines
        )

    def log_line(self, line_no: int) -> dict:
        log_name = self.choice(["monitor", "monitor", "hook", "hook", "error"])
        text = {
            "monitor": self.monitor_text,
            "hook": self.hook_text,
            "error": self.error_text,
        }[log_name]()
        return log_line(
            self.choice(HOST_NAMES),
            line_no,
            self.mostly(self.torn(text), None, "", "  ", "\t"),
            log_name,
        )

    def monitor_text(self) -> str:
        subject = self.choice(
            [
                "db1 (slave) IP:1",
                "db2 (master) IP:",
                "db3 IP:x",
                "(slave) IP:",
                " IP:",
                "a (b) IP:",
            ]
        )
        seconds = self.choice(["0", "12", "NULL", "1 is 2", "9" * 19])
        lag_message = f"Replication lag on {subject} is {seconds}"
        level = self.choice(
            ["[INFO] ", "[WARNING] ", "[ERROR] ", "[ERROR]", "[info] ", ""]
        )
        message = self.choice(
            [
                "Script started",
                "Script finished",
                level + self.choice([lag_message, subject, "Script started", ""]),
            ]
        )
        return f"{self.stamp()} {self.mostly('', self.stamp() + ' ')}{message}"

    def hook_text(self) -> str:
        def generate_nodes(count: int) -> str:
            names = self.choices(HOST_NAMES, k=count)
            return ",".join(
                self.mostly(f"[{name}]:3306", name, "", "[]:1", "a=b") for name in names
            )

        fields = [
            f"initiator={generate_nodes(1)}",
            f"event={self.mostly('master_down', 'slave_down', 'MASTER_DOWN', '')}",
            f"live_nodes={generate_nodes(self.randrange(6))}",
            self.mostly(
                f"slave_list={generate_nodes(2)}",
                "",
                "unknown=1",
                "event",
                f"initiator={generate_nodes(1)}",
            ),
        ]
        return f"{self.stamp()} {' '.join(self.sample(fields, len(fields)))}"

    def error_text(self) -> str:
        timestamp = self.stamp().replace(" ", "T") + self.mostly(
            ".000000Z", ".250000Z", ".1Z", "Z"
        )
        binlog_file = self.mostly("'binlog.7'", "''", "")
        position = self.mostly("42", "4x", "9" * 19)
        suffix = f"replication stopped in log {binlog_file} at position {position}"
        return f"{timestamp} 1 [Note] a b c d e f g {suffix}"
