"""Incremental pipeline over a landing folder, rerun whenever files arrive for the current or a past day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsieve.jobs.upkeep import ModelMaintenanceJob
from callsieve.models.knn import DEFAULT_K
from callsieve.operators import landing
from callsieve.operators.deliveries import with_start_second
from callsieve.operators.enrich import describe_calls
from callsieve.operators.joins import LookupTable
from callsieve.operators.repeats import flag_repeats
from callsieve.operators.slots import SlotIndexer
from callsieve.rules import DEFAULT_RULES, EnrichmentRules
from callsieve.sources.scratch import materialize, scratch_scope
from callsieve.sources.tables import KeyedTable, Table, batch_token


class FilePipeline:
    """Maintains the calls, quarantine and predictions tables and one model for all days under ``home``.

    Each run reads only unprocessed files. Repeat calls are detected within each ingest date, so only
    the stored partitions for those files' dates are read. The run upserts new calls and stored calls
    whose flag changes, then ``ModelMaintenanceJob`` trains and scores. The final tables match a single
    run over all files, regardless of how files are split across runs or where a run is interrupted.
    """

    def __init__(
        self,
        spark: SparkSession,
        home: str,
        k: int = DEFAULT_K,
        rules: EnrichmentRules = DEFAULT_RULES,
    ):
        self.spark = spark
        self.rules = rules
        self.ledger = Table(spark, f"{home}/ledger")
        self.quarantine = Table(spark, f"{home}/quarantine")
        self.calls = KeyedTable(
            spark, f"{home}/calls", landing.RECORD_ORDER, partition_by="ingest_date"
        )
        self.upkeep = ModelMaintenanceJob(self.calls, home, k)
        self.predictions = self.upkeep.predictions

    def run(self, files_df: DataFrame) -> None:
        """Load, train and score. With fewer than k training calls, all predictions are null."""
        self.load(files_df)
        self.upkeep.train()
        self.upkeep.score()
        self.upkeep.compact()

    def load(self, files_df: DataFrame) -> None:
        """Resume any interrupted load, then load new files. Each load first records its file manifest in the ledger."""
        with scratch_scope(self.spark):
            pending_files_df, load_no = landing.list_files(files_df), 0
            if self.ledger.exists():
                self._resume(files_df, self.ledger.last_number())
                pending_files_df, load_no = (
                    pending_files_df.join(self.ledger.read(), "file_name", "anti"),
                    self.ledger.last_number() + 1,
                )
            manifest = LookupTable(pending_files_df)
            if manifest.row_count or not load_no:
                self.ledger.append(manifest.table.withColumn("load_no", F.lit(load_no)))
                self._take(files_df, manifest, load_no)

    def _resume(self, files_df: DataFrame, load_no: int) -> None:
        if self.calls.commits.has(batch_token("load", load_no)):
            return
        manifest = LookupTable(
            self.ledger.read().filter(F.col("load_no") == load_no).drop("load_no")
        )
        if missing_file := manifest.table.join(files_df, "file_name", "anti").first():
            raise FileNotFoundError(
                f"load {load_no} was stopped and needs {missing_file.file_name} to be finished"
            )
        self._take(files_df, manifest, load_no)

    def _take(self, files_df: DataFrame, manifest: LookupTable, load_no: int) -> None:
        token = batch_token("load", load_no)
        parsed_df = materialize(
            landing.parse_files(landing.files_listed(files_df, manifest))
        )
        self.quarantine.append(landing.bad_records(parsed_df), token)
        new_calls_df = with_start_second(landing.good_records(parsed_df)).drop(
            "start_time"
        )
        self.calls.upsert(
            describe_calls(self._flag(new_calls_df, manifest), self.rules), token
        )

    def _flag(self, new_calls_df: DataFrame, manifest: LookupTable) -> DataFrame:
        indexer = SlotIndexer(self.rules, landing.RECORD_ORDER, scope=["ingest_date"])
        if not self.calls.exists():
            flagged_df = flag_repeats(
                new_calls_df, indexer.tie_breakers, indexer.scope, self.rules
            )
            return flagged_df.withColumn("was_repeated", F.lit(None).cast("string"))
        days = [
            day for (day,) in manifest.table.select("ingest_date").distinct().collect()
        ]
        stored_df = self.calls.versions().filter(F.col("ingest_date").isin(days))
        return indexer.admit(
            new_calls_df,
            indexer.entries(
                stored_df, new_calls_df.columns, indexer.keys_of(new_calls_df)
            ),
        ).calls
