"""Load landing files into an append-only warehouse table, each file exactly once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsieve.functions.times import to_epoch_seconds
from callsieve.operators import landing
from callsieve.operators.deliveries import with_start_second
from callsieve.operators.enrich import describe_calls
from callsieve.operators.joins import LookupTable
from callsieve.operators.repeats import flag_repeats
from callsieve.rules import DEFAULT_RULES, EnrichmentRules
from callsieve.schemas import ENRICHED_COLUMNS
from callsieve.sources.scratch import materialize, scratch_scope
from callsieve.sources.tables import ConnectorTable, Table, batch_token

WAREHOUSE_COLUMNS = (*landing.RECORD_ORDER, "load_no", "ingest_date", *ENRICHED_COLUMNS)


class WarehouseLoader:
    """Runs numbered loads into a warehouse table, with the ledger and quarantine tables stored under ``home``.

    A load first records its input files in the ledger, and is complete once its rejected records are
    committed to the quarantine. Connector appends may not be atomic, so a resumed load appends only
    the rows missing from the warehouse. Stored rows are immutable: repeats are flagged against rows
    with the same ingest date from the current and earlier loads.
    """

    def __init__(
        self,
        warehouse: ConnectorTable,
        home: str,
        rules: EnrichmentRules = DEFAULT_RULES,
    ):
        self.warehouse = warehouse
        self.ledger = Table(warehouse.spark, f"{home}/ledger")
        self.quarantine = Table(warehouse.spark, f"{home}/quarantine")
        self.rules = rules

    def run(self, files: DataFrame) -> int:
        """Resume any interrupted load, then load the files not yet in the ledger. Returns the new load number."""
        last_load_no = self.ledger.last_number() + 1 if self.ledger.exists() else 0
        if last_load_no and not self.quarantine.commits.has(
            batch_token("load", last_load_no)
        ):
            self._load(files, last_load_no, resumed=True)
        new_files = landing.list_files(files)
        if last_load_no:
            new_files = new_files.join(self.ledger.read(), "file_name", "anti")
        self.ledger.append(new_files.withColumn("load_no", F.lit(last_load_no + 1)))
        self._load(files, last_load_no + 1, resumed=False)
        return last_load_no + 1

    def _load(self, files: DataFrame, load_no: int, resumed: bool) -> None:
        with scratch_scope(self.warehouse.spark):
            manifest = LookupTable(
                self.ledger.read().filter(F.col("load_no") == load_no)
            )
            if (
                resumed
                and not manifest.table.join(files, "file_name", "anti").isEmpty()
            ):
                raise FileNotFoundError(
                    f"files of the unfinished load {load_no} are gone; restore them to go on"
                )
            parsed_df = materialize(
                landing.parse_files(landing.files_listed(files, manifest))
            )
            calls_df = describe_calls(
                with_start_second(landing.good_records(parsed_df)), self.rules
            )
            calls_df = calls_df.withColumn("load_no", F.lit(load_no))
            if not self.warehouse.exists():
                self.warehouse.append(self._flagged(calls_df, load_no))
            elif manifest.row_count:
                ingest_dates = [
                    ingest_date
                    for (ingest_date,) in manifest.table.select("ingest_date")
                    .distinct()
                    .collect()
                ]
                self.warehouse.append(
                    materialize(self._missing(calls_df, ingest_dates, load_no, resumed))
                )
            self.quarantine.append(
                landing.bad_records(parsed_df), batch_token("load", load_no)
            )

    def _flagged(self, calls_df: DataFrame, load_no: int) -> DataFrame:
        flagged_df = flag_repeats(
            calls_df, landing.RECORD_ORDER, scope=["ingest_date"], rules=self.rules
        )
        return flagged_df.filter(F.col("load_no") == load_no).select(*WAREHOUSE_COLUMNS)

    def _missing(
        self, calls_df: DataFrame, ingest_dates: list, load_no: int, resumed: bool
    ) -> DataFrame:
        """Return the load's rows that are not yet stored, reading only the required warehouse columns for ``ingest_dates``."""
        stored_df = self.warehouse.read().filter(
            F.col("ingest_date").isin(ingest_dates)
        )
        start_second = to_epoch_seconds(
            F.col("start_time").cast("timestamp_ntz")
        ).alias("start_second")
        history_df = stored_df.filter(F.col("load_no") < load_no)
        history_df = history_df.select(
            *landing.RECORD_ORDER,
            "load_no",
            "ingest_date",
            "call_id",
            "source_no",
            start_second,
        )
        flagged_df = self._flagged(
            calls_df.unionByName(history_df, allowMissingColumns=True), load_no
        )
        return (
            flagged_df.join(stored_df, list(landing.RECORD_ORDER), "anti")
            if resumed
            else flagged_df
        )
