"""Change streams over a table's change feed, consumed exactly once.

A *tracked table* is a stored table plus its feed: a stored table of change
rows (the table's columns plus ``commit_seq``, ``change_action`` and
``committed_at``), one labelled part per commit.  A *change stream* is a named
consumer position on that feed:

* ``open(after=K)`` starts the stream after commit K; earlier commits are never
  reported.  Opening again discards the old position.
* ``pending()`` shows the net changes past the position without moving it.
* ``consume(apply)`` runs a Structured Streaming query over the feed's files
  (``availableNow`` trigger, ``foreachBatch`` sink, checkpointed).  ``apply``
  receives each micro-batch's change rows and a batch label; it must write its
  target idempotently under that label.  The position is saved only after
  ``apply`` returns, and Spark's checkpoint commits the batch after that, so a
  stop before or after the target write replays the same batch with the same
  label, and the replay finds its write already present.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cairn.operators.multiset import ACTION, apply_changes, net_changes
from cairn.operators.mutate import update_where
from cairn.schemas import feed_schema
from cairn.sources.store import TableStore


# Before a commit's number in tags and part labels.
COMMIT = "commit-"


class StopAfterWrite(RuntimeError):
    """Raised on purpose after a batch's target write and before its position
    is saved, to exercise restarts."""


class TrackedTable:
    """A stored table and its change feed, kept in step."""

    def __init__(self, store: TableStore, name: str, schema: StructType):
        self.store = store
        self.name = name
        self.schema = schema
        self.feed = f"{name}__feed"
        self.payload = [f.name for f in schema.fields]

    # -- setup --------------------------------------------------------------
    def adopt(self, table_path: str, feed_path: str | None = None) -> None:
        """Take an existing table snapshot (and the feed of changes made since
        it) in place, without copying."""
        self.store.adopt(self.name, [table_path], self.schema)
        if feed_path is None:
            self.store.create(self.feed, feed_schema(self.schema))
        else:
            self.store.adopt(self.feed, [feed_path], feed_schema(self.schema))

    def create(self) -> None:
        self.store.create(self.name, self.schema)
        self.store.create(self.feed, feed_schema(self.schema))

    # -- reads --------------------------------------------------------------
    def stored(self) -> DataFrame:
        """The stored table: the state as of ``base_commit()``."""
        return self.store.read(self.name)

    def base_commit(self) -> int:
        """The commit the stored table reflects (0 for an adopted snapshot)."""
        return self._reflected()[0]

    def _reflected(self) -> tuple[int, list[int]]:
        """The commit up to which the stored table reflects every change, and
        the later commits it reflects too.

        Each write names its commit in what makes it live (a replacement's tag,
        an appended part's label), so a stop can't part the two."""
        _, tag = self.store.current(self.name)
        base = int(tag.removeprefix(COMMIT)) if tag.startswith(COMMIT) else 0
        named = [label.rpartition(f".{COMMIT}")[2] for label in self.store.labels(self.name)]
        later = sorted({int(n) for n in named if n.isdigit() and int(n) > base})
        while later and later[0] == base + 1:
            base = later.pop(0)
        return base, later

    def table(self, upto: int | None = None) -> DataFrame:
        """The table as it stands after every recorded commit, or after ``upto``,
        which must not precede the commits the stored table already reflects."""
        base, done = self._reflected()
        later = self.changes().filter(F.col("commit_seq") > F.lit(base))
        if upto is not None:
            if upto < base:
                raise ValueError(f"the stored table already reflects commit {base}")
            later = later.filter(F.col("commit_seq") <= F.lit(upto))
        if done:
            later = later.filter(~F.col("commit_seq").isin(done))
        return apply_changes(self.stored(), later, self.payload)

    def changes(self) -> DataFrame:
        return self.store.read(self.feed)

    def last_commit(self) -> int:
        """Largest commit number in the feed, 0 when it is empty.

        Kept in a small file updated with every recorded commit, so the
        ever-growing feed is scanned only once, the first time it is asked."""
        text = self.store.fs.read_text(self._last_marker())
        if text:
            seq, _, seen = text.partition(" ")
            if seen == self.store.version(self.feed):
                return int(seq)
        top = int(self.changes().agg(F.max("commit_seq")).collect()[0][0] or 0)
        self._remember_last(top)
        return top

    def _last_marker(self) -> str:
        return f"{self.store.path(self.feed)}/_LAST_COMMIT"

    def _remember_last(self, seq: int) -> None:
        self.store.fs.write_text(self._last_marker(), f"{seq} {self.store.version(self.feed)}")

    # -- writes -------------------------------------------------------------
    def record(self, change_rows: DataFrame, label: str | None = None) -> int | None:
        """Append change rows (payload columns and ``change_action``) to the
        feed as one new commit; returns its number, or None when there are no
        rows (no commit).  Recording a label that is already in the feed
        writes nothing and returns that commit's number."""
        if label is not None and self.store.has_part(self.feed, label):
            top = self.store.read_part(self.feed, label).agg(F.max("commit_seq")).first()[0]
            return None if top is None else int(top)
        if not change_rows.limit(1).collect():
            return None
        seq = self.last_commit() + 1
        rows = change_rows.select(
            F.lit(seq).cast("long").alias("commit_seq"),
            F.col(ACTION),
            F.localtimestamp().alias("committed_at"),
            *self.payload,
        )
        self.store.append(self.feed, rows, label or f"commit-{seq}")
        self._remember_last(seq)
        return seq

    def deliver(self, feed_rows: DataFrame, label: str) -> None:
        """Append already-numbered change rows (full feed schema) to the feed."""
        self.store.append(self.feed, feed_rows.select(*feed_schema(self.schema).names), label)

    def append_rows(self, rows: DataFrame, label: str | None = None) -> int | None:
        """Append rows to the stored table, recording them as one INSERT commit
        (None when there are no rows).

        The feed is written first: it is the commit point.  Repeating a call
        with the same label after a failure writes nothing twice."""
        label = label or f"rows-{uuid.uuid4().hex}"
        seq = self.record(rows.select(*self.payload, F.lit("INSERT").alias(ACTION)), label)
        if seq is not None:
            self._store_recorded(label, seq)
        return seq

    def finish_append(self, label: str) -> bool:
        """Store the rows that an interrupted ``append_rows`` recorded; False if it recorded none."""
        if not self.store.has_part(self.feed, label):
            return False
        self._store_recorded(label, self.store.read_part(self.feed, label).agg(F.max("commit_seq")).first()[0])
        return True

    def _store_recorded(self, label: str, seq: int) -> None:
        base, later = self._reflected()
        if seq > base and seq not in later:  # else a repeated call
            rows = self.store.read_part(self.feed, label).select(*self.payload)
            self.store.append(self.name, rows, f"{label}.{COMMIT}{seq}")

    def update_where(self, cond, assignments) -> int | None:
        """Update matching rows: record each match as a DELETE of the old image
        and an INSERT of the new one in one commit, then store the updated
        table.  Returns the commit number, or None when nothing matched."""
        current = self.table()
        hit = F.coalesce(cond, F.lit(False))
        old = current.filter(hit)
        if not old.limit(1).collect():
            return None
        new = update_where(old, F.lit(True), assignments)
        changes = old.withColumn(ACTION, F.lit("DELETE")).unionByName(
            new.withColumn(ACTION, F.lit("INSERT"))
        )
        seq = self.record(changes)
        if seq is None:
            return None
        self.store.replace(self.name, update_where(current, cond, assignments), tag=f"{COMMIT}{seq}")
        return seq

    def truncate(self) -> None:
        """Remove every row, keeping the declared schema."""
        empty = self.store.spark.createDataFrame([], self.schema)
        self.store.replace(self.name, empty, tag=f"{COMMIT}{self.last_commit()}")


class ChangeStream:
    """A named, durable consumer position on a tracked table's feed."""

    def __init__(self, spark: SparkSession, table: TrackedTable, name: str):
        self.spark = spark
        self.table = table
        self.name = name
        self.state = f"{table.store.path(table.feed)}/_streams/{name}"
        self.fs = table.store.fs

    # -- position -----------------------------------------------------------
    def _read_int(self, leaf: str) -> int | None:
        text = self.fs.read_text(f"{self.state}/{leaf}")
        return None if text is None or text == "" else int(text)

    def is_open(self) -> bool:
        return self._read_int("start") is not None

    def open(self, after: int | None = None) -> int:
        """Start (or restart) the stream after commit ``after``, by default
        after the latest commit, so only later changes are reported."""
        start = self.table.last_commit() if after is None else int(after)
        epoch = (self._read_int("epoch") or 0) + 1
        self.fs.mkdirs(self.state)
        self.fs.write_text(f"{self.state}/position", str(start))
        self.fs.write_text(f"{self.state}/start", str(start))
        self.fs.write_text(f"{self.state}/epoch", str(epoch))
        return start

    def drop(self) -> None:
        """End the stream; it reports nothing until it is opened again."""
        for leaf in ("start", "position"):
            self.fs.write_text(f"{self.state}/{leaf}", "")

    def position(self) -> int:
        """Last commit consumed (or the start position)."""
        pos = self._read_int("position")
        if pos is None:
            raise RuntimeError(f"stream {self.name} is not open")
        return pos

    # -- reading ------------------------------------------------------------
    def pending_changes(self) -> DataFrame:
        """Raw change rows past the position."""
        return self.table.changes().filter(F.col("commit_seq") > F.lit(self.position()))

    def pending(self) -> DataFrame:
        """Net change rows past the position; the position does not move."""
        return net_changes(self.pending_changes(), self.table.payload)

    # -- consuming ----------------------------------------------------------
    def consume(
        self,
        apply: Callable[[DataFrame, str], None],
        stop_after_write: bool = False,
    ) -> None:
        """Apply every pending change exactly once.

        ``apply(change_rows, label)`` gets the raw change rows of one
        micro-batch (all of its commits) and a label naming the batch.
        """
        start = self._read_int("start")
        if start is None:
            raise RuntimeError(f"stream {self.name} is not open")
        epoch = self._read_int("epoch")
        schema = feed_schema(self.table.schema)
        sources = [
            self.spark.readStream.schema(schema)
            .option("maxFileAge", "36500d")
            .parquet(path)
            for path in self.table.store.stream_paths(self.table.feed)
        ]
        changes = sources[0]
        for other in sources[1:]:
            changes = changes.unionByName(other)
        changes = changes.filter(F.col("commit_seq") > F.lit(start))

        def run_batch(batch: DataFrame, batch_id: int) -> None:
            # The batch is read twice (its last commit, then the apply step).
            batch = batch.persist()
            try:
                top = batch.agg(F.max("commit_seq")).collect()[0][0]
                apply(batch, f"{self.name}-e{epoch}-b{batch_id}")
            finally:
                batch.unpersist()
            if stop_after_write:
                raise StopAfterWrite(f"stopped after writing batch {batch_id}")
            if top is not None and int(top) > self.position():
                self.fs.write_text(f"{self.state}/position", str(int(top)))

        query = (
            changes.writeStream.foreachBatch(run_batch)
            .option("checkpointLocation", f"{self.state}/checkpoint-e{epoch}")
            .trigger(availableNow=True)
            .queryName(f"consume_{self.name}_{epoch}")
            .start()
        )
        query.awaitTermination()


def net_inserts(change_rows: DataFrame, payload: Sequence[str]) -> DataFrame:
    """The INSERT rows of the net changes (new rows and update after-images)."""
    return net_changes(change_rows, payload).filter(F.col(ACTION) == "INSERT").drop(ACTION)
