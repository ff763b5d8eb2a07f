"""Per-call streaming state, kept in Spark's state store.

The store holds one entry per caller and slot (see ``operators.slots``) and, on streams that
deduplicate redeliveries, one per call id. A batch looks up only the keys that its own calls touch,
so its cost is independent of both the length and the density of the history.

Flagging a call requires its entries as they were *before* the batch, which a streaming aggregate does
not provide. Calls therefore only issue key lookups. The batch computes the new entries with regular
DataFrame operations, which pre-aggregate hot callers before any shuffle, and writes them to a staging
table that the same stream reads. These updates are applied in the next batch, ahead of that batch's
lookups, and only the entries that it looks up are emitted.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsieve.operators.slots import SlotIndexer
from callsieve.sources.scratch import materialize_measured
from callsieve.streaming.relay import StagingTable

_HISTORY = "history"


@dataclass(frozen=True)
class BatchState:
    """A materialized micro-batch and the state looked up for it.

    Attributes:
        arrivals: The batch's rows, excluding discarded redeliveries.
        n_arrivals: The row count of ``arrivals``.
        entries: The slot entries that those rows touch, and possibly others.
        moved: The previous ``call_id``, caller and start time of calls replaced by an arrival with
            a different caller or start time; None if there are none.
    """

    arrivals: DataFrame
    n_arrivals: int
    entries: DataFrame
    moved: DataFrame | None


def _call_id_key() -> Column:
    return F.concat(F.lit("#"), "call_id")


class CallStateStore:
    """The state of one streaming query, which must run with ``feeds_itself``.

    Args:
        calls: A stream with at least ``call_id``, ``source_no`` and ``start_second``. If it has an
            ``arrival`` column, it is deduplicated by id, keeping the row with the lowest ``arrival``.
        checkpoint: The query's checkpoint location, under which state updates are staged.
        replaces: Whether a row replaces an already processed row with the same id and a later ``arrival``.
    """

    def __init__(
        self,
        calls: DataFrame,
        slot_indexer: SlotIndexer,
        checkpoint: str,
        replaces: bool = True,
    ):
        self.drops_redeliveries = "arrival" in calls.columns
        self.calls = (
            calls.dropna(subset=["call_id"]) if self.drops_redeliveries else calls
        )
        self.columns = calls.drop("arrival").columns
        self.slots = slot_indexer
        self.replaces = replaces
        self.notes = StagingTable(calls.sparkSession, f"{checkpoint}/notes")
        self._arrival_type = dict(calls.dtypes).get("arrival", "int")

    def begin_with(self, history: DataFrame) -> None:
        """Seed the state with stored, flagged calls before the first batch. Redeliveries never replace them."""
        self._send(
            history, F.lit(None), self.slots.entries(history, self.columns), _HISTORY
        )

    def holds_only_history(self) -> bool:
        """Return whether the state was seeded from history and no batch has updated it since."""
        return self.notes.commits.has(_HISTORY) and self.notes.last_number() == 0

    def stream(self) -> DataFrame:
        """Return the calls plus the ``key`` and ``value`` of the entries each batch touches. Use in update mode."""
        call_type = self.calls.select(*self.columns).schema.simpleString()
        updates = self.notes.read_stream(
            f"""key string, version bigint, slot struct<first: {call_type}, opens: boolean, latest_before: bigint>,
            seen struct<arrival: {self._arrival_type}, source_no: string, start_second: bigint>"""
        )
        keys = (
            F.array_append(self.slots.keys(), _call_id_key())
            if self.drops_redeliveries
            else self.slots.keys()
        )
        # The timestamp is constant within a batch, even on replay. If the clock goes back, we only emit extra entries.
        now = F.unix_millis(F.current_timestamp())
        lookups = self.calls.select(F.explode(keys).alias("key"), now.alias("asked_at"))
        aggs = F.max_by(F.struct("slot", "seen"), "version").alias("value"), F.max(
            "asked_at"
        ).alias("asked_at")
        state = (
            lookups.unionByName(updates, allowMissingColumns=True)
            .groupBy("key")
            .agg(*aggs)
        )
        matches = state.filter(
            F.col("value").isNotNull() & (F.col("asked_at") >= now)
        ).drop("asked_at")
        call_rows = self.calls.select(F.struct(*self.calls.columns).alias("call"))
        return call_rows.unionByName(matches, allowMissingColumns=True)

    def recall(self, batch: DataFrame) -> BatchState:
        """Materialize a micro-batch of ``stream``, which also updates the state store."""
        call, seen = F.col("call"), F.col("value.seen")
        if self.drops_redeliveries:
            by_key = batch.withColumn("call_id", call["call_id"]).groupBy(
                F.coalesce("key", _call_id_key()).alias("key")
            )
            merged = by_key.agg(
                F.min_by(call, call["arrival"]).alias("call"),
                F.first("value", True).alias("value"),
            )
            is_earliest = call.isNotNull() & (
                seen.isNull() | (call["arrival"] < seen["arrival"])
            )
            batch = merged.filter(is_earliest | F.col("value.slot").isNotNull())
        same_caller, same_start = (
            seen[name].eqNullSafe(call[name]) for name in ("source_no", "start_second")
        )
        is_moved = seen.isNotNull() & ~(same_caller & same_start)
        # Read the batch back through the job's own session, because the stream's session has AQE disabled.
        df, metrics = materialize_measured(
            batch, self.notes.spark, arrivals=F.count(call), moved=F.count_if(is_moved)
        )
        return BatchState(
            df.filter(call.isNotNull()).select("call.*"),
            metrics["arrivals"],
            df.filter(call.isNull()).select("key", "value.slot"),
            (
                df.filter(is_moved)
                .select("call.call_id", "value.seen.*")
                .drop("arrival")
                if metrics["moved"]
                else None
            ),
        )

    def note(self, arrivals: DataFrame, entries: DataFrame, token: str) -> None:
        """Stage a batch's call ids and changed slot entries as state updates, visible from the next batch on."""
        self._send(
            arrivals, F.col("arrival") if self.replaces else F.lit(None), entries, token
        )

    def _send(
        self, calls: DataFrame, arrival: Column, entries: DataFrame, token: str
    ) -> None:
        if self.drops_redeliveries:
            seen = F.struct(
                arrival.cast(self._arrival_type).alias("arrival"),
                "source_no",
                "start_second",
            )
            id_entries = calls.select(_call_id_key().alias("key"), seen.alias("seen"))
            entries = entries.unionByName(id_entries, allowMissingColumns=True)
        version = self.notes.last_number() + 1 if self.notes.exists() else 0
        self.notes.send(
            entries.withColumn("version", F.lit(version).cast("long")), token
        )
