"""A task-local priority queue that spills to shared storage when it exceeds its in-memory capacity."""

import heapq
import re
import uuid
from collections.abc import Iterator

import numpy as np
from pyarrow.fs import FileSystem

Entry = tuple[int, ...]

_ENTRIES_PER_READ = 1024


class SpillingPriorityQueue:
    """A min-priority queue of equal-length tuples of 64-bit integers.

    Above ``capacity`` entries, the larger half is spilled to ``spill_dir`` as a sorted run, which is
    read back one small buffer at a time. Each run is private to this queue and is deleted once it
    has been fully read; a retried task starts with a new queue.
    """

    def __init__(self, capacity: int, spill_dir: str):
        self.capacity = capacity
        self.runs_written = 0
        # Arrow does not recognise Hadoop's s3a and s3n URI schemes.
        self._folder = re.sub("^s3[an]:", "s3:", spill_dir)
        self._fresh: list[Entry] = []
        self._runs: list[tuple[Entry, int, Iterator[Entry]]] = []

    def push(self, entry: Entry) -> None:
        heapq.heappush(self._fresh, entry)
        if len(self._fresh) > self.capacity:
            self._fresh.sort()
            run = self._spill(np.array(self._fresh[self.capacity // 2 :], np.int64))
            del self._fresh[self.capacity // 2 :]
            self.runs_written += 1
            heapq.heappush(self._runs, (next(run), self.runs_written, run))

    def pop_below(self, limit: Entry) -> Iterator[Entry]:
        """Remove and yield the entries that sort before ``limit``."""
        while True:
            if (
                self._runs
                and self._runs[0][0] < limit
                and (not self._fresh or self._runs[0][0] < self._fresh[0])
            ):
                entry, run_id, run = heapq.heappop(self._runs)
                if next_entry := next(run, None):
                    heapq.heappush(self._runs, (next_entry, run_id, run))
                yield entry
            elif self._fresh and self._fresh[0] < limit:
                yield heapq.heappop(self._fresh)
            else:
                return

    def _spill(self, entries: np.ndarray) -> Iterator[Entry]:
        fs, spill_dir = FileSystem.from_uri(self._folder)
        fs.create_dir(spill_dir)
        path = f"{spill_dir}/{uuid.uuid4().hex}"
        with fs.open_output_stream(path) as stream:
            stream.write(entries.tobytes())
        return _read_run(fs, path, entries.shape[1])


def _read_run(fs: FileSystem, path: str, entry_width: int) -> Iterator[Entry]:
    with fs.open_input_stream(path) as stream:
        while buffer := stream.read(8 * entry_width * _ENTRIES_PER_READ):
            yield from map(
                tuple, np.frombuffer(buffer, np.int64).reshape(-1, entry_width).tolist()
            )
    fs.delete_file(path)
