"""Incrementally maintain a table of flagged calls from a stream.

Each call is flagged and written immediately, based on the data seen so far. If a late-arriving call
makes it a repeat, its row is updated. No watermark delays or drops data, so the table always matches
a batch run over the calls received so far.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsieve.jobs.merging import FlaggedCalls
from callsieve.operators.deliveries import with_start_second
from callsieve.sources.compaction import DEFAULT_POLICY, CompactionPolicy
from callsieve.streaming.memory import CallStateStore, BatchState
from callsieve.streaming.runner import StreamJob, write_stream_to_table

Step = Callable[[DataFrame], DataFrame]


def upsert_flagged_calls(
    calls: DataFrame,
    table: FlaggedCalls,
    checkpoint: str,
    postprocess: Step,
    compaction: CompactionPolicy | None = DEFAULT_POLICY,
) -> StreamJob:
    """Upsert each batch's calls and any stored calls whose flag they change, applying ``postprocess`` first.

    ``calls`` must be a valid input stream for ``CallStateStore``. With a new checkpoint, state is
    bootstrapped from any calls already in the table; after that, only this stream may add calls to it.
    A batch reads the table only if a call's earliest delivery arrives after one with a different caller
    or start time. The slots that the call vacates are then rebuilt from the corresponding week's data.
    """
    state_store = CallStateStore(calls, table.slots, checkpoint)
    if table.exists() and not state_store.notes.exists():
        state_store.begin_with(table.read())
    n_history = table.versions().count() if state_store.holds_only_history() else 0

    def upsert_batch(batch_df: DataFrame, token: str) -> None:
        batch_state = state_store.recall(batch_df)
        if not batch_state.n_arrivals and table.exists():
            return
        tombstones = (
            None if batch_state.moved is None else table.placed(batch_state.moved)
        )
        entries = (
            batch_state.entries
            if tombstones is None
            else _rebuild_vacated_slots(batch_state, table, state_store.columns)
        )
        changes = table.slots.admit(
            batch_state.arrivals.select(*state_store.columns), entries
        )
        # Write the table last, so that a batch interrupted before this commit is retried against unchanged data.
        state_store.note(batch_state.arrivals, changes.entries, token)
        table.upsert(table.placed(postprocess(changes.calls)), token, tombstones)

    return write_stream_to_table(
        state_store.stream(),
        table,
        checkpoint,
        upsert_batch,
        compaction,
        feeds_itself=True,
        n_history=n_history,
    )


def _rebuild_vacated_slots(
    batch_state: BatchState, table: FlaggedCalls, columns: list[str]
) -> DataFrame:
    """Return the batch's slot entries, recomputing each vacated slot from its remaining calls."""
    vacated_keys = table.slots.keys_of(batch_state.moved)
    remaining_entries = table.slots.entries(
        table.around(batch_state.moved, without=batch_state.moved),
        columns,
        vacated_keys,
    )
    rebuilt_entries = vacated_keys.table.join(
        remaining_entries, "key", "left"
    ).withColumn("rebuilt", F.lit(True))
    return vacated_keys.attach(batch_state.entries, ["key"], "anti").unionByName(
        rebuilt_entries, allowMissingColumns=True
    )


def flag_stream(
    deliveries: DataFrame, table: FlaggedCalls, checkpoint: str
) -> StreamJob:
    """Maintain one row per call with its caller and repeat flag, based on its earliest ingested delivery."""
    arrival = F.col("ingested_at").alias("arrival")
    calls = with_start_second(deliveries).select(
        "call_id", "source_no", "start_second", arrival
    )
    return upsert_flagged_calls(
        calls, table, checkpoint, lambda df: df.drop("was_repeated")
    )
