"""Base class for all streaming jobs.

The jobs must deduplicate rows and accept arbitrarily late data. Doing so with executor state would
make that state grow without bound, and one busy host would be a hot key pinned to a single task.
State is therefore kept in stored tables, and each micro-batch is merged into them with the same
skew-safe operators that the batch jobs use.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fleetkeeper.operators.frames import create_empty_df
from fleetkeeper.sources.store import Draft, TableStore


@dataclass(frozen=True)
class StreamJob(ABC):
    """Merges every micro-batch into a store exactly once.

    A batch's changes are committed atomically with its batch number, so a batch that Spark replays
    after a failure is detected and skipped.
    """

    store: TableStore

    @property
    def name(self) -> str:
        """The name used for the job's checkpoint and its progress marker in the store."""
        return type(self).__name__

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply stateless transformations. Only filters and projections made here are pushed down."""
        return stream

    @abstractmethod
    def merge(self, draft: Draft, batch: DataFrame) -> None:
        """Merge a prepared batch into the job's tables, creating them if absent."""

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query. Without a ``trigger_interval``, process the available input and stop."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.prepare(stream)
            .writeStream.foreachBatch(self.process)
            .option(
                "checkpointLocation", self.store.folder.resolve(f"streams/{self.name}")
            )
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream: DataFrame) -> None:
        """Process all input that has arrived since the last run, blocking until done."""
        self.start(stream).awaitTermination()
        if self._mark not in self.store.current().marks:
            # No file has arrived yet. An empty batch creates the tables that readers expect.
            self.process(
                self.prepare(create_empty_df(self.store.spark, stream.schema)), -1
            )

    def process(self, batch: DataFrame, batch_no: int) -> None:
        """Merge a prepared batch, skipping it if ``batch_no`` has already been committed."""
        with self.store.draft() as draft:
            if self._mark not in draft.marks or batch_no > draft.marks[self._mark]:
                self.merge(draft, batch)
                draft.marks[self._mark] = batch_no

    @property
    def _mark(self) -> str:
        return f"streams/{self.name}"
