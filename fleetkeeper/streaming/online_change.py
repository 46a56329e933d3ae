"""An online schema change whose new copy follows every write to the table until the switch."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from fleetkeeper.errors import Refused
from fleetkeeper.functions.columns import known_as, quoted
from fleetkeeper.model import REGIONS, TenantTable
from fleetkeeper.operators.alterations import Alteration, altered
from fleetkeeper.operators.changes import (
    altered_changes,
    apply_changes,
    changes_between,
    net_changes,
)
from fleetkeeper.operators.keyed import without_superseded
from fleetkeeper.operators.sieve import with_keys
from fleetkeeper.plans.alter import checked, require_stable_keys
from fleetkeeper.plans.partitions import by_region
from fleetkeeper.plans.verify import verify_values
from fleetkeeper.session import materialize
from fleetkeeper.sources.layout import Layout, levels_of
from fleetkeeper.sources.store import Draft, Version
from fleetkeeper.streaming.job import StreamJob

# What the copy notes with each change. ``write_no`` counts the writes that it has taken in.
_NOTES = "change_seq bigint, deleted boolean, outside_feed boolean, write_no int"
# A write outside the feed comes after all changes that the feed had brought by then.
_COMMIT_ORDER = ["change_seq", "outside_feed", "write_no"]


@dataclass(frozen=True)
class OnlineChange(StreamJob):
    """Call `begin`, follow the change feed for as long as needed, then `switch`.

    The stored copy has two parts: the altered rows as of `begin`, and the changes since. A batch
    only adds its own keys' last changes to the second, so its cost depends on nothing else. Deletes
    stay there as tombstones, which keeps a late, older change from reviving a row.

    Other jobs, such as a transfer, may write the table meanwhile. Their writes aren't in the feed,
    so one is derived for them from the partitions that they replaced or added.

    With ``write_through``, each batch is committed to the table as well, so that its readers and
    other jobs see it before the switch.
    """

    table: TenantTable
    steps: Sequence[Alteration]
    write_through: bool = False

    @property
    def name(self) -> str:
        return f"{super().name}-{self.table.name}"

    def begin(self) -> None:
        """Write the altered copy beside the table, unless an earlier process has done so."""
        require_stable_keys(self.table, self.steps)
        with self.store.draft() as draft:
            if draft.has(self._base):
                if draft.marks[self._base]["change"] != self._identity:
                    raise Refused(f"another change of {self.table.name} has begun")
                return
            copy = self._copy(draft, writes=0)
            # Tombstones hold nulls, so the columns' rules are left off.
            plain = [StructField(field.name, field.dataType) for field in copy.schema]
            draft.create_if_absent(
                self._changes, StructType([*plain, *StructType.fromDDL(_NOTES)])
            )

    def merge(self, draft: Draft, batch: DataFrame) -> None:
        self._take_in_outside_writes(draft)
        if self.write_through:
            self._commit(draft, batch)
        self._note(draft, batch, outside_feed=False)

    def catch_up_writes(self) -> None:
        """Take in what other jobs have written. Each batch does so too, and so can `switch`."""
        with self.store.draft() as draft:
            self._take_in_outside_writes(draft)

    def changed_rows(self) -> DataFrame:
        """The copy's rows and tombstones for the keys that have changed since it was taken."""
        return self._net(self.store.current()).drop(*_COMMIT_ORDER[1:])

    def rows(self) -> DataFrame:
        """The copy with all the changes that it has taken in."""
        return apply_changes(
            self.store.read(self._base), self.changed_rows(), self.table.key
        )

    def switch(self, catch_up: bool = True) -> None:
        """Fold the changes into the copy, verify it and put it in the table's place.

        It is refused while the copy lacks a committed write, and stops if one commits meanwhile.
        The copy must equal the altered table value by value, except where a step's SQL sets them.
        """
        if catch_up:
            self.catch_up_writes()
        with self.store.draft() as draft:
            if self._outside_writes(draft) != ([], []):
                raise Refused(
                    f"the copy of {self.table.name} lacks a write of another job"
                )
            net = materialize(self._net(draft), "changes")
            self._fold(draft, self._base, net, draft.marks[self._base]["resplit"])
            self._verify(draft, net.filter(F.expr(f"NOT ({self._in_table})")))
            draft.tables[self.table.name] = draft.tables.pop(self._base)
            del (
                draft.tables[self._changes],
                draft.tables[self._seen],
                draft.marks[self._base],
            )

    def copy_again(self) -> None:
        """Take a new copy, after another job has changed the columns. The feed's changes stay."""
        with self.store.draft() as draft:
            self._copy(draft, draft.marks[self._base]["writes"])

    def _copy(self, draft: Draft, writes: int) -> DataFrame:
        progress = {"writes": writes, "writes_copied": writes, "resplit": []}
        draft.marks[self._base] = {"change": self._identity} | progress
        draft.tables[self._base] = draft.tables[self._seen] = draft.layout(
            self.table.name
        )
        levels = by_region(draft, self.table).partition_by
        return draft.rebuild(self._base, partial(checked, steps=self.steps), levels)

    def _outside_writes(self, tables: Version) -> tuple[list[str], list[str]]:
        """The folders that have left the table and joined it since the copy last looked."""
        seen = tables.layout(self._seen)
        now = tables.layout(self.table.name)
        if _columns(seen) != _columns(now):
            raise Refused(
                f"another job changed the columns of {self.table.name}; copy it again"
            )
        return sorted({*seen.folders} - {*now.folders}), sorted(
            {*now.folders} - {*seen.folders}
        )

    def _take_in_outside_writes(self, draft: Draft) -> None:
        left, joined = self._outside_writes(draft)
        if not left and not joined:
            return
        before = draft.read(self._seen, left)
        after = draft.read(self.table.name, joined)
        reached = draft.read(self._changes).agg(F.max("change_seq")).first()[0]
        feed = changes_between(before, after, self.table.key)
        self._note(
            draft, feed.withColumn("change_seq", F.lit(reached).cast("long")), True
        )
        if draft.layout(self._base).bounds:
            # The write may have split these ranges, and the copy's rows must follow.
            ranges = list(map(levels_of, left))
            own = [
                folder
                for folder in draft.folders(self._base)
                if levels_of(folder) in ranges
            ]
            self._remember(
                draft, resplit=sorted({*own, *draft.marks[self._base]["resplit"]})
            )
        draft.tables[self._seen] = draft.layout(self.table.name)

    def _note(self, draft: Draft, feed: DataFrame, outside_feed: bool) -> None:
        number = draft.marks[self._base]["writes"] + 1
        # A derived feed already has just each key's last state.
        reduced = altered_changes if outside_feed else net_changes
        net = reduced(feed, self.table.key, partial(checked, steps=self.steps))
        notes = {"outside_feed": F.lit(outside_feed), "write_no": F.lit(number)}
        draft.append(self._changes, net.withColumns(notes))
        self._remember(draft, writes=number)

    def _commit(self, draft: Draft, batch: DataFrame) -> None:
        """Apply a batch to the table itself, except for changes that later ones have overtaken."""
        key = self.table.key
        net = net_changes(batch, self.table.key, lambda rows: rows)
        noted = with_keys(draft.read(self._changes), batch, key)
        reached = noted.groupBy(key).agg(F.expr("max(change_seq) AS _reached"))
        due = net.join(reached, key, "left").filter(
            "(change_seq <= _reached) IS NOT TRUE"
        )
        self._fold(draft, self.table.name, materialize(due, "changes"))
        draft.tables[self._seen] = draft.layout(self.table.name)

    def _fold(
        self, draft: Draft, table: str, net: DataFrame, also: Sequence[str] = ()
    ) -> None:
        """Rewrite only the partitions in which a stored row changes. New rows are just added."""
        key = self.table.key
        met = materialize(
            with_keys(draft.read(table, net).select(key), net, key), "keys"
        )
        touched = {*also, *([] if met.isEmpty() else draft.folders(table, met))}
        draft.rewrite(
            table, partial(apply_changes, net=net, key=key, met=met), sorted(touched)
        )

    def _net(self, tables: Version) -> DataFrame:
        """Each key's last change, unless the table had it when it was copied."""
        noted = tables.read(self._changes)
        copied = tables.marks[self._base]["writes_copied"]
        last = without_superseded(noted, self.table.key, _COMMIT_ORDER)
        due = last.filter(f"write_no > {copied} OR NOT ({self._in_table})")
        return due.select(*map(quoted, noted.columns))

    def _verify(self, draft: Draft, only_in_feed: DataFrame) -> None:
        computed = [name for step in self.steps if step.sql() for name in step.writes()]

        def comparable(rows: DataFrame) -> DataFrame:
            return rows.drop(*known_as(rows.schema, *computed))

        expected = []
        for owned, part in draft.layout(self.table.name).parts():
            rows = altered(draft.scan(part), self.steps)
            expected.append(
                apply_changes(rows, only_in_feed, self.table.key).filter(owned)
            )
        sides = (
            [*map(comparable, parts)] for parts in (expected, draft.parts(self._base))
        )
        verify_values(self.table.name, *sides)

    def _remember(self, draft: Draft, **progress) -> None:
        draft.marks[self._base] = draft.marks[self._base] | progress

    @property
    def _identity(self) -> str:
        return repr([*self.steps, self.write_through])

    @property
    def _in_table(self) -> str:
        """SQL for whether the table itself has a noted change."""
        return f"outside_feed OR {self.write_through}"

    @property
    def _base(self) -> str:
        return f"{self.table.name}.copy"

    @property
    def _changes(self) -> str:
        return f"{self.table.name}.copy_changes"

    @property
    def _seen(self) -> str:
        """The table as the copy last saw it. This shares the table's folders."""
        return f"{self.table.name}.copy_seen"


def _columns(layout: Layout) -> list:
    schemas = (
        schema for region in REGIONS for schema in layout.schemas({"region": region})
    )
    return [
        [(f.name, f.dataType.simpleString(), f.metadata) for f in schema]
        for schema in schemas
    ]
