"""Incremental maintenance of repeat flags for out-of-order calls, using one index entry per caller and slot.

A slot is a time bucket as long as the repeat limit, so every call in a slot except the first is a
repeat. The first is a repeat if the caller's last call in the previous slot started within the
limit. An incoming call therefore affects only the entries for its own slot and the next, and each
entry needs just three fields regardless of call volume:

- ``first``: the full record of the slot's first call, the only stored call whose flag can change;
- ``opens``: whether that call is stored as a non-repeat, i.e. starts a new repeat chain;
- ``latest_before``: the start time of the last call in the previous slot.

An entries table has the columns ``key`` and ``slot``, a struct of these three fields.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsieve.functions.calls import to_yes_no
from callsieve.operators.joins import LookupTable, lookup, null_safe_key
from callsieve.operators.repeats import slot_index
from callsieve.rules import DEFAULT_RULES, EnrichmentRules
from callsieve.sources.scratch import materialize


@dataclass(frozen=True)
class SlotUpdate:
    """The changes produced by a batch of incoming calls.

    Attributes:
        entries: The new or updated index entries.
        calls: All incoming calls, plus each stored call whose flag changes, with ``is_repeated``.
            Stored calls have their previous flag in ``was_repeated``.
    """

    entries: DataFrame
    calls: DataFrame


@dataclass(frozen=True)
class SlotIndexer:
    """Assigns calls to slots, and builds and updates the slot index entries.

    Attributes:
        tie_breakers: Columns that together uniquely identify a row. Omit if call ids are unique.
        scope: Additional non-null key columns on which a call and its predecessor must match.
    """

    rules: EnrichmentRules = DEFAULT_RULES
    tie_breakers: Sequence[str] = ()
    scope: Sequence[str] = ()

    def keys(self) -> Column:
        """Return the keys of a call's own slot and the next as an array, empty if the start time is null."""
        return F.when(
            F.col("start_second").isNotNull(), F.array(self._key(0), self._key(1))
        ).otherwise(F.array())

    def keys_of(self, calls: DataFrame) -> LookupTable:
        """Return the distinct slot keys affected by ``calls``."""
        return LookupTable(calls.select(F.explode(self.keys()).alias("key")).distinct())

    def entries(
        self,
        flagged_calls: DataFrame,
        columns: Sequence[str],
        key_filter: LookupTable | None = None,
    ) -> DataFrame:
        """Build index entries from stored calls, keeping ``columns`` of each slot's first call.

        If ``key_filter`` is given, only entries with those keys are returned. A call may occur several
        times with an increasing ``version``; the latest version is used. Partial aggregation limits
        the shuffle to one row per slot from each task.
        """
        version_order = (
            -F.col("version") if "version" in flagged_calls.columns else F.lit(0)
        )
        candidates = self._offers(
            flagged_calls,
            columns,
            (F.col("is_repeated") == "no").alias("opens"),
            version_order.alias("age"),
        )
        if key_filter and key_filter.is_small:
            candidates = key_filter.attach(candidates, ["key"], "semi")
        earliest_call = F.min_by(
            F.struct("first", "opens"), self._place(F.col("first"), F.col("age"))
        )
        aggregated = candidates.groupBy("key").agg(
            earliest_call.alias("leading"),
            F.max("latest_before").alias("latest_before"),
        )
        entries = aggregated.select(
            "key",
            F.struct("leading.first", "leading.opens", "latest_before").alias("slot"),
        )
        return (
            entries.join(key_filter.table, "key", "semi")
            if key_filter and not key_filter.is_small
            else entries
        )

    def admit(self, incoming_calls: DataFrame, entries: DataFrame) -> SlotUpdate:
        """Merge ``incoming_calls`` into the index, flag their repeats and correct the affected stored flags.

        An incoming call with the same caller, start time and identifying columns as a stored call replaces it.

        Args:
            incoming_calls: The calls to flag. They must already be persisted.
            entries: Existing entries, including at least those affected by the incoming calls. An entry
                whose optional ``rebuilt`` column is true counts as changed, and its ``slot`` may be null.
        """
        candidates = self._offers(
            incoming_calls, incoming_calls.columns, F.lit(False).alias("rebuilt")
        )
        merged = (
            candidates.unionByName(entries, allowMissingColumns=True)
            .groupBy("key")
            .agg(
                F.min_by("first", self._place(F.col("first"))).alias("newcomer"),
                F.max("latest_before").alias("latest_before"),
                F.first("slot", ignorenulls=True).alias("old"),
                F.bool_or("rebuilt").alias("rebuilt"),
            )
        )
        incoming_first = F.col("newcomer")
        stored_first = F.col("old.first")
        was_chain_start = F.col("old.opens")
        is_new_first = incoming_first.isNotNull() & F.coalesce(
            self._place(incoming_first) <= self._place(stored_first), F.lit(True)
        )
        first_call = F.when(is_new_first, incoming_first).otherwise(stored_first)
        latest_before = F.greatest("latest_before", "old.latest_before")
        is_chain_start = F.when(
            first_call.isNotNull(),
            ~self._in_reach(first_call["start_second"], latest_before),
        )
        slot = F.struct(
            first_call.alias("first"),
            is_chain_start.alias("opens"),
            latest_before.alias("latest_before"),
        )
        flag_changed = (
            was_chain_start != (is_chain_start & ~is_new_first)
        ) & ~self._place(incoming_first).eqNullSafe(self._place(stored_first))
        changed_entries = materialize(
            merged.filter(
                is_new_first | F.col("rebuilt") | ~slot.eqNullSafe(F.col("old"))
            ).select(
                "key",
                slot.alias("slot"),
                (is_new_first & is_chain_start).alias("newcomer_opens"),
                F.when(flag_changed, F.struct(stored_first, was_chain_start)).alias(
                    "turned"
                ),
            )
        )
        return SlotUpdate(
            changed_entries.select("key", "slot"),
            self._flagged(incoming_calls, changed_entries),
        )

    def with_stored_predecessor(
        self, calls: DataFrame, entries: DataFrame, output_col: str
    ) -> DataFrame:
        """Add a boolean ``output_col`` indicating whether each call repeats a stored call indexed in ``entries``."""
        keyed_calls = calls.withColumn(
            "key", F.when(F.col("start_second").isNotNull(), self._key(0))
        )
        is_after_first = F.coalesce(
            self._place(F.col("slot.first")) < self._place(F.struct(*calls.columns)),
            F.lit(False),
        )
        is_repeated = is_after_first | self._in_reach(
            F.col("start_second"), F.col("slot.latest_before")
        )
        return lookup(keyed_calls, entries, ["key"]).select(
            *calls.columns, is_repeated.alias(output_col)
        )

    def _key(self, slot_offset: int) -> Column:
        slot = slot_index(F.col("start_second"), self.rules) + slot_offset
        key_parts = [part.cast("string") for part in (*map(F.col, self.scope), slot)]
        return F.concat_ws("/", *key_parts, null_safe_key(F.col("source_no")))

    def _place(self, call: Column, *extra_sort_cols: Column) -> Column:
        """Return the sort key that orders calls within a slot, or null if ``call`` is null."""
        sort_cols = [
            call[name].alias(name)
            for name in ("start_second", "call_id", *self.tie_breakers)
        ]
        return F.when(call.isNotNull(), F.struct(*sort_cols, *extra_sort_cols))

    def _in_reach(self, start_second: Column, previous_start: Column) -> Column:
        return F.coalesce(
            start_second - previous_start <= self.rules.repeat_seconds, F.lit(False)
        )

    def _offers(
        self, calls: DataFrame, columns: Sequence[str], *extra_cols: Column
    ) -> DataFrame:
        """Explode each call into two candidate rows: ``first`` for its own slot and ``latest_before`` for the next."""
        in_own_slot = F.col("slots_ahead") == 0
        return calls.select(
            "*", F.posexplode(self.keys()).alias("slots_ahead", "key")
        ).select(
            "key",
            F.when(in_own_slot, F.struct(*columns)).alias("first"),
            F.when(~in_own_slot, F.col("start_second")).alias("latest_before"),
            *extra_cols,
        )

    def _flagged(
        self, incoming_calls: DataFrame, changed_entries: DataFrame
    ) -> DataFrame:
        join_keys = list(self.tie_breakers) or ["call_id"]
        new_chain_starts = changed_entries.filter("newcomer_opens").select(
            "slot.first.*", "newcomer_opens"
        )
        corrections = changed_entries.filter(F.col("turned").isNotNull()).select(
            "turned.first.*", "turned"
        )
        flag_updates = new_chain_starts.unionByName(
            corrections, allowMissingColumns=True
        ).select(*join_keys, "newcomer_opens", "turned")
        joined = incoming_calls.select(
            *join_keys, F.struct(*incoming_calls.columns).alias("arrival")
        ).join(flag_updates, join_keys, "full")
        is_stored = F.col("arrival").isNull()
        was_chain_start = F.col("turned.opens")
        is_incoming_repeat = (
            F.col("arrival.start_second").isNotNull() & F.col("newcomer_opens").isNull()
        )
        return joined.withColumn("call", F.coalesce("arrival", "turned.first")).select(
            "call.*",
            to_yes_no(
                F.when(is_stored, was_chain_start).otherwise(is_incoming_repeat)
            ).alias("is_repeated"),
            F.when(is_stored, to_yes_no(~was_chain_start)).alias("was_repeated"),
        )
