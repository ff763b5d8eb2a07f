"""Retention for the call deliveries table: roll old rows up into daily totals without blocking ingestion."""

import datetime
import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsieve.functions.ratios import total
from callsieve.functions.times import epoch_to_utc, to_whole_seconds
from callsieve.sources.tables import CommitLog, Table

DEFAULT_KEEP_DAYS = 14

_JOURNAL_FILE = "_pass.json"


def call_date() -> Column:
    """Return the UTC date of ``start_time``, falling back to ``ingested_at``."""
    return (
        F.coalesce(epoch_to_utc(to_whole_seconds(F.col("start_time"))), "ingested_at")
        .cast("date")
        .alias("call_date")
    )


class RetentionJob:
    """Rolls expired rows of ``calls`` up into totals stored under ``home``. No other job may compact ``calls``.

    Each pass first journals the commits it covers and its retention cutoff. It then adds the expired
    rows to the totals and compacts the remaining rows. Both steps are idempotent, so an interrupted
    pass can be resumed. Rows appended after the journal entry are handled by the next pass.
    """

    def __init__(self, calls: Table, home: str, keep_days: int = DEFAULT_KEEP_DAYS):
        self.calls = calls
        self.journal = CommitLog(calls.spark, f"{home}/journal")
        self.expired = Table(calls.spark, f"{home}/totals")
        self.keep_days = keep_days

    def run(self) -> list[str]:
        """Run a full retention pass and return the result of ``finish``."""
        self.begin()
        return self.finish()

    def begin(self) -> None:
        """Complete any interrupted pass, then journal a new one as of the latest ingest date ever stored."""
        self.finish()
        last_plan = self._last_pass()
        last_commit = self.calls.last_number()
        max_ingest_date = (
            self.calls.read(last_commit)
            .agg(F.max(F.col("ingested_at").cast("date")))
            .first()[0]
        )
        as_of_date = max(
            str(max_ingest_date or datetime.date.min), last_plan.get("day", "")
        )
        plan = {"through": last_commit, "day": as_of_date, "keep_days": self.keep_days}
        if not plan.items() <= last_plan.items():
            with self.journal.publish("pass") as staging_dir:
                staging_dir.write_text(_JOURNAL_FILE, json.dumps(plan))

    def finish(self) -> list[str]:
        """Execute the latest journaled pass and delete the superseded files written by this run.

        Returns the superseded directories from earlier runs, which are left for the storage layer to expire.
        """
        plan = self._last_pass()
        if not plan:
            return []
        is_expired = (
            F.datediff(F.lit(plan["day"]).cast("date"), call_date()) > plan["keep_days"]
        )
        if not self.expired.commits.has(plan["token"]):
            expired_by_date = (
                self.calls.read(plan["through"]).filter(is_expired).groupBy(call_date())
            )
            aggs = F.count("*").alias("n_expired"), total("call_duration").alias(
                "expired_duration"
            )
            self.expired.append(expired_by_date.agg(*aggs), plan["token"])
        self.calls.compact(
            lambda df: df.filter(~is_expired), plan["through"], plan["token"]
        )
        return self.calls.commits.remove_own_superseded()

    def _last_pass(self) -> dict:
        entries = self.journal.names()
        if not entries:
            return {}
        plan = json.loads(
            self.journal.folder.read_text(f"{entries[-1]}/{_JOURNAL_FILE}")
        )
        return {**plan, "token": f"pass.batch{len(entries):010d}"}

    def counts(self) -> DataFrame:
        """Return the expired and retained row counts and durations (in seconds) for each call date."""
        measures = F.lit(1).alias("n_kept"), F.col("call_duration").alias(
            "kept_duration"
        )
        retained_df = self.calls.read().select(call_date(), *measures)
        combined_df = self.expired.read().unionByName(
            retained_df, allowMissingColumns=True
        )
        return combined_df.groupBy("call_date").agg(
            *[total(name).alias(name) for name in combined_df.columns[1:]]
        )
