"""A staging table for passing rows to a running stream."""

from pyspark.sql import DataFrame

from callsieve.sources.tables import Table

# Consumed rows are purged after this many writes.
_CLEARED_AFTER = 32


class StagingTable(Table):
    """A table read by a single stream, whose rows can be discarded once consumed.

    The writer may be at most one write ahead of the batches that the stream has started, so only
    the last two writes can be re-read after a restart.
    """

    def send(self, rows: DataFrame, token: str) -> None:
        """Append rows idempotently, and periodically purge this process's earlier writes."""
        self.append(rows, token)
        if len(self.commits.live()) > _CLEARED_AFTER:
            self.compact(
                lambda consumed: consumed.limit(0), through=self.last_number() - 2
            )
            self.commits.remove_own_superseded()
