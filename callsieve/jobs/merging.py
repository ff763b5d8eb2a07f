"""Incremental merges of new and late-arriving calls into a table of flagged calls.

A late call can turn a stored call into a repeat and so change its prediction. The table is
partitioned by start week. A merge scans only the partitions its calls fall in and reduces them to
one row per affected time slot. Streaming jobs keep those rows in the state store instead.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsieve.functions.calls import to_yes_no
from callsieve.functions.times import WEEK, period_index
from callsieve.jobs.scoring import with_predictions
from callsieve.models.knn import KnnModel
from callsieve.operators.deliveries import (
    deduplicate_deliveries,
    deduplicate_stored_deliveries,
    anti_join_on_key,
    with_start_second,
)
from callsieve.operators.enrich import describe_calls
from callsieve.operators.joins import lookup
from callsieve.operators.repeats import flag_repeats
from callsieve.operators.slots import SlotIndexer
from callsieve.rules import DEFAULT_RULES, EnrichmentRules
from callsieve.sources.scratch import materialize
from callsieve.sources.tables import KeyedTable


class FlaggedCalls(KeyedTable):
    """Keyed table of calls with at least the caller, ``start_second`` and ``is_repeated`` columns.

    The key is the call ID, or ``tie_breakers`` for a table that retains every delivery.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rules: EnrichmentRules = DEFAULT_RULES,
        tie_breakers: Sequence[str] = (),
    ):
        super().__init__(
            spark, path, tie_breakers or ["call_id"], partition_by="start_week"
        )
        self.rules = rules
        self.slots = SlotIndexer(rules, tie_breakers)

    def placed(self, calls: DataFrame) -> DataFrame:
        """Add the ``start_week`` partition column."""
        return calls.withColumn("start_week", period_index(F.col("start_second"), WEEK))

    def stored_rows(self, calls: DataFrame) -> DataFrame:
        """Return the latest stored rows matching the keys in ``calls``. A small key set avoids shuffling the table."""
        return self.newest(
            lookup(self.versions(), calls.select(*self.key), self.key, "left_semi")
        )

    def changes(self, arrivals: DataFrame) -> DataFrame:
        """Return the rows to upsert, each with its ``action``, to add ``arrivals`` and keep all repeat flags correct.

        Args:
            arrivals: Calls not yet in the table, in its schema but without the columns that repeat detection adds.
        """
        if not self.exists():
            flagged_df = flag_repeats(
                arrivals, self.slots.tie_breakers, rules=self.rules
            )
            return self.placed(flagged_df).withColumn("action", F.lit("insert"))
        slot_entries_df = self.slots.entries(
            self.around(arrivals), arrivals.columns, self.slots.keys_of(arrivals)
        )
        action = F.when(F.col("was_repeated").isNull(), "insert").otherwise("update")
        return (
            self.placed(self.slots.admit(arrivals, slot_entries_df).calls)
            .withColumn("action", action)
            .drop("was_repeated")
        )

    def judged(self, arrivals: DataFrame) -> DataFrame:
        """Return only the inserts from ``changes`` for an existing table, shuffling just the sort keys of stored rows."""
        sort_columns = dict.fromkeys(
            ["start_second", "call_id", *self.slots.tie_breakers]
        )
        slot_entries_df = self.slots.entries(
            self.around(arrivals), list(sort_columns), self.slots.keys_of(arrivals)
        )
        with_predecessor_df = self.slots.with_stored_predecessor(
            arrivals, slot_entries_df, "follows_stored"
        )
        flagged_df = flag_repeats(
            with_predecessor_df,
            self.slots.tie_breakers,
            rules=self.rules,
            stored_like=arrivals,
        )
        is_repeated = to_yes_no(
            F.col("follows_stored") | (F.col("is_repeated") == "yes")
        )
        return self.placed(
            flagged_df.select(*arrivals.columns, is_repeated.alias("is_repeated"))
        )

    def around(self, calls: DataFrame, without: DataFrame | None = None) -> DataFrame:
        """Return a superset of the row versions in or adjacent to the slots of ``calls``, excluding deleted rows and keys in ``without``."""
        start_second = F.col("start_second")
        margin_seconds = 2 * (self.rules.repeat_seconds + 1)
        weeks_df = calls.select(
            F.explode(
                F.sequence(
                    period_index(start_second - margin_seconds, WEEK),
                    period_index(start_second + margin_seconds, WEEK),
                )
            )
        )
        versions_df = self.versions().filter(
            F.col("start_week").isin(
                [week for (week,) in weeks_df.distinct().collect()]
            )
        )
        if self.has_withdrawals():
            tombstones_df = (
                versions_df.filter("withdrawn")
                .groupBy(*self.key)
                .agg(F.max("version").alias("valid_from"))
            )
            versions_df = lookup(versions_df, tombstones_df, self.key).filter(
                "version >= coalesce(valid_from, 0)"
            )
        if without is not None:
            versions_df = lookup(
                versions_df, without.select(*self.key), self.key, "left_anti"
            )
        return versions_df.filter("withdrawn IS NULL").drop("withdrawn", "valid_from")


def _build_initial_calls(deliveries: DataFrame, table: FlaggedCalls) -> DataFrame:
    """Deduplicate and flag the calls for a table's initial load, without adding derived columns."""
    calls_df = with_start_second(deduplicate_stored_deliveries(deliveries))
    timed_deliveries_df = with_start_second(deliveries)
    flagged_df = flag_repeats(
        calls_df,
        table.slots.tie_breakers,
        rules=table.rules,
        stored_like=timed_deliveries_df,
    )
    # start_time is rebuilt as a string from start_second, so the raw numeric value need not be shuffled.
    return flagged_df.withColumn("start_time", F.lit(None).cast("string"))


def _add_derived_columns(flagged_df: DataFrame, table: FlaggedCalls) -> DataFrame:
    enriched_df = describe_calls(flagged_df, table.rules)
    return table.placed(
        enriched_df.select(*enriched_df.drop("is_repeated").columns, "is_repeated")
    )


def _find_new_calls(deliveries: DataFrame, table: FlaggedCalls) -> DataFrame:
    calls_df = materialize(
        describe_calls(
            with_start_second(deduplicate_deliveries(deliveries)), table.rules
        )
    )
    return materialize(anti_join_on_key(calls_df, table.stored_rows(calls_df)))


def merge_calls(deliveries: DataFrame, table: FlaggedCalls) -> DataFrame:
    """Enrich and insert new calls and correct the affected repeat flags in a single upsert.

    Returns the inserted and updated rows with their ``action``. The initial load scans ``deliveries`` several times.
    """
    if not table.exists():
        table.upsert(
            _add_derived_columns(_build_initial_calls(deliveries, table), table)
        )
        return table.read().withColumn("action", F.lit("insert"))
    changes_df = materialize(table.changes(_find_new_calls(deliveries, table)))
    table.upsert(changes_df.drop("action"))
    return changes_df


def score_unscored(
    deliveries: DataFrame, model_path: str, predictions: FlaggedCalls
) -> DataFrame:
    """Score and append the calls missing from the predictions table, and return them.

    Existing rows provide caller history but are not updated. The initial load scans
    ``deliveries`` several times.
    """
    if predictions.exists():
        new_calls_df = materialize(
            predictions.judged(_find_new_calls(deliveries, predictions))
        )
    else:
        new_calls_df = _add_derived_columns(
            materialize(_build_initial_calls(deliveries, predictions)), predictions
        )
    scored_df = with_predictions(
        new_calls_df, KnnModel.load(predictions.spark, model_path)
    )
    predictions.upsert(scored_df)
    return scored_df
