"""Compaction scheduling for tables that are written every few seconds."""

from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass

from callsieve.sources.tables import Table


@dataclass(frozen=True)
class CompactionPolicy:
    """Limits how many live commits a table may have before they are compacted into one.

    Compaction rewrites the whole table, so larger tables are compacted less often: one commit is
    allowed per ``bytes_per_commit`` of the last compaction's output. Up to ``max_commits``, this
    keeps the amortized rewrite cost per write independent of table size.
    """

    min_commits: int = 32
    max_commits: int = 2048
    bytes_per_commit: int = 2**30

    def allowed_commits(self, compacted_bytes: int) -> int:
        return min(
            max(compacted_bytes // self.bytes_per_commit, self.min_commits),
            self.max_commits,
        )


DEFAULT_POLICY = CompactionPolicy()


class Compactor:
    """Compacts a table in a background thread. The writer calls ``after_write`` after each write.

    The writer blocks only if a slow compaction lets live commits reach twice the limit. With
    ``free_storage``, superseded commits written by this process are deleted when the next compaction
    starts, which gives readers a full compaction interval to finish reading them.
    """

    def __init__(
        self,
        table: Table,
        policy: CompactionPolicy = DEFAULT_POLICY,
        free_storage: bool = True,
    ):
        self.table = table
        self.policy = policy
        self.free_storage = free_storage
        self._running: Future | None = None
        self._allowed: dict[str, int] = {}

    def after_write(self) -> None:
        """Start a compaction if one is due. Re-raises the error from a failed background compaction."""
        live_commits = self.table.commits.live()
        if len(live_commits) <= self.policy.min_commits:
            return
        if live_commits[0] not in self._allowed:
            self._allowed = {
                live_commits[0]: self.policy.allowed_commits(
                    self.table.commits.folder.child(live_commits[0]).size()
                )
            }
        commit_limit = self._allowed[live_commits[0]]
        if self._running:
            if self._running.done() or len(live_commits) >= 2 * commit_limit:
                self.wait()
                self.after_write()
        elif len(live_commits) > commit_limit:
            if self.free_storage:
                self.table.commits.remove_own_superseded()
            pool = ThreadPoolExecutor(1, "compaction")
            self._running = pool.submit(self.table.compact)
            pool.shutdown(wait=False)

    def wait(self) -> None:
        """Block until any running compaction finishes."""
        future, self._running = self._running, None
        if future:
            future.result()
