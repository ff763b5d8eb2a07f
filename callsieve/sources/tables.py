"""Parquet tables with atomic commits, so that jobs can safely restart after an interruption.

A table is a directory with one plain Parquet subdirectory per commit. Each write goes to a hidden
staging directory and is published by a single rename, so readers never see partial writes. Commits
are immutable: newer ones supersede older ones. A table supports one writer at a time plus a
concurrent compaction, and requires a file system with atomic directory renames.
"""

from __future__ import annotations

import datetime
import json
import re
import urllib.parse
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from callsieve.sources.folders import HadoopFolder

_METADATA_FILE = "_table.json"
_SOURCES = "_sources"
_SOURCE_SCHEMA = "file_name string, ingest_date date"

_COMPACT = "compact"
_BATCH_TOKEN = re.compile(r"(.+)\.batch(\d+)")
_UNNAMED_TOKEN = re.compile(r"[0-9a-f]{32}")


def number_of(commit: str) -> int:
    return int(commit.removeprefix("commit=").split("-")[0])


def _get_commit_kind(commit: str) -> str:
    return commit.split("-")[1]


def _sort_commits(commits: Iterable[str]) -> list[str]:
    """Sort commits oldest first. A compaction shares the number of the last commit it covers and sorts after it."""
    return sorted(
        commits,
        key=lambda commit: (
            number_of(commit),
            _get_commit_kind(commit) == _COMPACT,
            commit,
        ),
    )


def _build_sequence_glob(start: int) -> str:
    """Build a glob pattern for the ten-digit sequence numbers greater than or equal to ``start``."""
    digits = f"{start:010d}"
    higher_prefixes = [
        f"{digits[:i]}[{int(digit) + 1}-9]"
        for i, digit in enumerate(digits)
        if digit != "9"
    ]
    return f"{{{','.join([digits, *higher_prefixes])}}}"


def batch_token(writer_id: str, batch_id: int) -> str:
    """Build a batch's idempotency token. Batch ids must increase, as compaction keeps only each writer's highest."""
    return f"{writer_id}.batch{batch_id}"


def _parse_token(token: str) -> tuple[str, int]:
    match = _BATCH_TOKEN.fullmatch(token)
    return (f"{match[1]}.batch", int(match[2])) if match else (token, 0)


class CommitLog:
    """The commits in a table directory, named ``commit=<number>-<kind>-<token>``.

    The token is an idempotency key: it identifies the unit of work so that retries can be detected.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.folder = HadoopFolder(spark, path)
        self._published: set[str] = set()

    def names(self) -> list[str]:
        """List all published commits, oldest first."""
        return _sort_commits(self.folder.find("commit=*"))

    def live(self) -> list[str]:
        """List the commits from the latest replace or compaction onward, without fetching older ones."""
        base_commits = _sort_commits(
            self.folder.find(f"commit=*-{{replace,{_COMPACT}}}-*")
        )
        names = (
            _sort_commits(
                self.folder.find(
                    f"commit={_build_sequence_glob(number_of(base_commits[-1]))}*"
                )
            )
            if base_commits
            else self.names()
        )
        # A compaction may have been published between the two listings.
        base_indexes = [
            i
            for i, name in enumerate(names)
            if _get_commit_kind(name) in ("replace", _COMPACT)
        ]
        return names[max(base_indexes, default=0) :]

    def has(self, token: str | None) -> bool:
        """Return whether a commit with this token was published, even if it has since expired."""
        if token is None:
            return False
        writer_id, batch_id = _parse_token(token)
        is_listed = any(
            name.split("-", 2)[2] == token
            for name in self.folder.find(f"commit=*-{token}")
        )
        return is_listed or self._carried_tokens().get(writer_id, -1) >= batch_id

    def tokens_through(self, commit_number: int) -> dict[str, int]:
        """Return each writer's highest batch id up to ``commit_number``, which a compaction must preserve."""
        max_batch_ids = self._carried_tokens()
        for token in (
            name.split("-", 2)[2]
            for name in self.names()
            if number_of(name) <= commit_number
        ):
            if not _UNNAMED_TOKEN.fullmatch(token):
                writer_id, batch_id = _parse_token(token)
                max_batch_ids[writer_id] = max(
                    batch_id, max_batch_ids.get(writer_id, 0)
                )
        return max_batch_ids

    def _carried_tokens(self) -> dict[str, int]:
        compactions = _sort_commits(self.folder.find(f"commit=*-{_COMPACT}-*"))
        return self.description(compactions[-1])["tokens"] if compactions else {}

    def description(self, commit: str) -> dict:
        return json.loads(self.folder.read_text(f"{commit}/{_METADATA_FILE}"))

    @contextmanager
    def publish(
        self, kind: str, token: str | None = None, commit_number: int | None = None
    ) -> Iterator[HadoopFolder]:
        """Yield a hidden staging directory and publish it on success, by default as the next commit."""
        if token is not None and not re.fullmatch(r"[\w.-]+", token):
            raise ValueError(
                f"a token becomes part of a folder name, which {token!r} cannot"
            )
        staging_dir = self.folder.child(f"_staged-{uuid.uuid4().hex}")
        yield staging_dir
        if commit_number is None:
            commit_number = max(map(number_of, self.live()), default=-1) + 1
        name = f"commit={commit_number:010d}-{kind}-{token or uuid.uuid4().hex}"
        staging_dir.rename(self.folder.child(name))
        self._published.add(name)

    def superseded(self) -> list[str]:
        """List the commits covered by the latest compaction. Deleting them loses no rows or tokens."""
        names = self.names()
        return names[
            : max(
                (
                    i
                    for i, name in enumerate(names)
                    if _get_commit_kind(name) == _COMPACT
                ),
                default=0,
            )
        ]

    def remove_own_superseded(self) -> list[str]:
        """Delete the superseded commits published by this instance and return the paths of the others."""
        superseded = self.superseded()
        for name in self._published.intersection(superseded):
            self.folder.child(name).remove()
        return [
            f"{self.folder.path}/{name}"
            for name in superseded
            if name not in self._published
        ]


class Table:
    """A table that supports atomic appends and full overwrites.

    Writes with a ``token`` are idempotent: they commit at most once, regardless of retries.
    """

    def __init__(self, spark: SparkSession, path: str, partition_by: str | None = None):
        self.spark = spark
        self.commits = CommitLog(spark, path)
        self.path = self.commits.folder.path
        self.partition_by = partition_by

    def exists(self) -> bool:
        """Return whether the table has any commit, even an empty one."""
        return bool(self.commits.live())

    def append(self, rows: DataFrame, token: str | None = None) -> None:
        """Append rows atomically."""
        self._write(rows, "append", token)

    def replace(self, rows: DataFrame, token: str | None = None) -> None:
        """Replace the table's contents atomically."""
        self._write(rows, "replace", token)

    def read(self, through: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the snapshot as of commit ``through``. Later writes do not affect it."""
        return self._rows(self._live(through))

    def last_number(self) -> int:
        """Return the latest commit number. Compaction does not increment it."""
        return number_of(self._live()[-1])

    def read_stream(self, schema: StructType | str, **options) -> DataFrame:
        """Stream the appends to an unpartitioned table. Compaction does not redeliver rows."""
        self.commits.folder.create()
        return (
            self.spark.readStream.schema(schema)
            .options(**options)
            .parquet(f"{self.path}/commit=*-append-*")
        )

    def compact(
        self,
        row_filter: Callable[[DataFrame], DataFrame] | None = None,
        through: int | None = None,
        token: str | None = None,
    ) -> None:
        """Compact all commits, or those up to ``through``, into one with few files, applying ``row_filter`` if given.

        Concurrent writes and idempotency tokens are preserved. Afterwards, ``commits.superseded()``
        can be expired once all streaming readers of the table have consumed them.
        """
        if self.commits.has(token):
            return
        input_commits = self._live(through)
        if row_filter is None and _get_commit_kind(input_commits[-1]) == _COMPACT:
            return
        rows = self._rows(input_commits)
        commit_number = number_of(input_commits[-1])
        with self.commits.publish(_COMPACT, token, commit_number) as staging_dir:
            rows = rows if row_filter is None else row_filter(rows)
            output_df = rows if self.partition_by else rows.hint("rebalance")
            self._store(
                output_df, staging_dir, self.commits.tokens_through(commit_number)
            )
            self._carry_over(input_commits, staging_dir)

    def _live(self, through: int | None = None) -> list[str]:
        names = [
            name
            for name in self.commits.live()
            if through is None or number_of(name) <= through
        ]
        if not names:
            raise FileNotFoundError(
                f"nothing has been written to the table at {self.path}"
            )
        return names

    def _rows(self, commits: list[str]) -> DataFrame:
        return self._scan(commits).drop("commit")

    def _write(self, rows: DataFrame, kind: str, token: str | None) -> None:
        if not self.commits.has(token):
            with self.commits.publish(kind, token) as staging_dir:
                self._store(rows, staging_dir)

    def _store(
        self,
        rows: DataFrame,
        staging_dir: HadoopFolder,
        tokens: dict[str, int] | None = None,
    ) -> None:
        partition_cols = [self.partition_by] if self.partition_by else []
        # Rebalance to avoid small files while still splitting skewed partitions.
        output_df = rows.hint("rebalance", *partition_cols) if partition_cols else rows
        output_df.write.partitionBy(*partition_cols).parquet(staging_dir.path)
        metadata = {
            "layout": self._layout(),
            "schema": rows.schema.jsonValue(),
            "tokens": tokens,
        }
        staging_dir.write_text(_METADATA_FILE, json.dumps(metadata))

    def _carry_over(self, input_commits: list[str], staging_dir: HadoopFolder) -> None:
        """Hook for subclasses to copy auxiliary data from the input commits into a compaction."""

    def _layout(self) -> dict:
        return {"kind": "plain", "partition_by": self.partition_by}

    def _scan(self, folders: list[str]) -> DataFrame:
        """Read commit or partition directories, given oldest first, and add a ``commit`` column."""
        stored_schema = StructType.fromJson(
            self.commits.description(folders[-1].split("/")[0])["schema"]
        )
        schema = StructType([*stored_schema, StructField("commit", StringType())])
        paths = [f"{self.path}/{folder}" for folder in folders]
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*paths)
            .select(*schema.names)
        )


class KeyedTable(Table):
    """A merge-on-read table maintained by upserts. Reads return the latest version of each key."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        partition_by: str | None = None,
    ):
        super().__init__(spark, path, partition_by)
        self.key = list(key)

    def upsert(
        self,
        rows: DataFrame,
        token: str | None = None,
        withdrawn: DataFrame | None = None,
    ) -> None:
        """Upsert ``rows``, which must be unique by key, and write tombstones for the stored rows in ``withdrawn``."""
        if withdrawn is None:
            self.append(rows, token)
        else:
            tombstones = withdrawn.withColumn("withdrawn", F.lit(True))
            self._write(
                rows.unionByName(tombstones, allowMissingColumns=True),
                "withdraw",
                token,
            )

    def versions(self) -> DataFrame:
        """Return all row versions from the last compaction onward, with an increasing ``version`` column.

        ``withdrawn`` is true for tombstones, which delete earlier versions of their key, and null otherwise.
        """
        return self._versions(self._live())

    def _versions(self, commits: list[str]) -> DataFrame:
        commit_number = F.substring_index("commit", "-", 1).cast("long")
        return self._scan(commits).withColumn("version", commit_number).drop("commit")

    def has_withdrawals(self) -> bool:
        """Return whether ``versions`` may contain tombstones."""
        return any(_get_commit_kind(commit) == "withdraw" for commit in self._live())

    def newest(self, versions: DataFrame) -> DataFrame:
        """Return the latest row per key, excluding deleted keys. ``versions`` must hold every version of its keys."""
        latest_first = Window.partitionBy(*self.key).orderBy(
            F.desc("version"), F.asc_nulls_first("withdrawn")
        )
        ranked_df = versions.withColumn("age", F.row_number().over(latest_first))
        return ranked_df.filter("age = 1 AND withdrawn IS NULL").drop(
            "age", "version", "withdrawn"
        )

    def _rows(self, commits: list[str]) -> DataFrame:
        if len(commits) == 1:
            return (
                self._scan(commits)
                .filter("withdrawn IS NULL")
                .drop("commit", "withdrawn")
            )
        return self.newest(self._versions(commits))

    def _store(
        self,
        rows: DataFrame,
        staging_dir: HadoopFolder,
        tokens: dict[str, int] | None = None,
    ) -> None:
        if "withdrawn" not in rows.columns:
            rows = rows.withColumn("withdrawn", F.lit(None).cast("boolean"))
        super()._store(rows, staging_dir, tokens)

    def _layout(self) -> dict:
        return {**super()._layout(), "kind": "keyed", "key": self.key}


class DailyTable(Table):
    """A table partitioned by ``ingest_date``, where each write overwrites whole daily partitions."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, partition_by="ingest_date")

    def write_days(self, rows: DataFrame, sources: DataFrame | None = None) -> None:
        """Add or overwrite every date partition in ``rows`` or ``sources``. A date only in ``sources`` is emptied.

        ``sources`` holds the ``ingest_date`` and ``file_name`` of every input file for these partitions.
        """
        with self.commits.publish("append") as staging_dir:
            self._store(rows, staging_dir)
            if sources is not None:
                self._store_sources(sources, staging_dir)

    def days(self) -> list[datetime.date]:
        """List the dates that have been written, including those with no rows."""
        return sorted(
            map(datetime.date.fromisoformat, self._newest(self.commits.live()))
        )

    def sources(self) -> DataFrame:
        """Return the source files of the current partitions."""
        return self._sources(self.commits.live())

    def _newest(self, commits: list[str]) -> dict[str, list[str]]:
        """Map each date to its data and source directories in the latest of ``commits`` that has either."""
        if not commits:
            return {}
        commit_glob = f"commit={_build_sequence_glob(number_of(commits[0]))}*"
        commit_indexes = {name: i for i, name in enumerate(commits)}
        folders_by_day: dict[str, dict[int, list[str]]] = {}
        for pattern in (
            f"{commit_glob}/ingest_date=*",
            f"{commit_glob}/{_SOURCES}/ingest_date=*",
        ):
            for folder in self.commits.folder.find(pattern):
                if (i := commit_indexes.get(folder.split("/")[0])) is not None:
                    folders_by_day.setdefault(folder.rpartition("=")[2], {}).setdefault(
                        i, []
                    ).append(folder)
        return {
            day: by_commit[max(by_commit)] for day, by_commit in folders_by_day.items()
        }

    def _folders(self, commits: list[str], of_sources: bool) -> list[str]:
        latest_folders = (
            folder for folders in self._newest(commits).values() for folder in folders
        )
        return sorted(
            folder
            for folder in latest_folders
            if (f"/{_SOURCES}/" in folder) == of_sources
        )

    def _rows(self, commits: list[str]) -> DataFrame:
        folders = self._folders(commits, of_sources=False)
        return (
            self._scan(folders).drop("commit")
            if folders
            else self._scan(commits[-1:]).drop("commit").limit(0)
        )

    def _sources(self, commits: list[str]) -> DataFrame:
        paths = [
            f"{self.path}/{folder}"
            for folder in self._folders(commits, of_sources=True)
        ]
        if not paths:
            return self.spark.createDataFrame([], _SOURCE_SCHEMA).limit(0)
        file_names_df = (
            self.spark.read.schema("file_name string")
            .option("recursiveFileLookup", True)
            .parquet(*paths)
        )
        ingest_date = F.regexp_extract(
            "_metadata.file_path", r"ingest_date=([^/]+)/[^/]+$", 1
        ).cast("date")
        return file_names_df.select("file_name", ingest_date.alias("ingest_date"))

    def _store_sources(self, sources: DataFrame, staging_dir: HadoopFolder) -> None:
        manifest_df = sources.select("file_name", "ingest_date").hint(
            "rebalance", "ingest_date"
        )
        manifest_df.write.partitionBy("ingest_date").parquet(
            staging_dir.child(_SOURCES).path
        )

    def _carry_over(self, input_commits: list[str], staging_dir: HadoopFolder) -> None:
        self._store_sources(self._sources(input_commits), staging_dir)

    def _layout(self) -> dict:
        return {"kind": "daily"}


def open_table(spark: SparkSession, path: str) -> Table:
    """Open the existing table at ``path`` as the table type recorded in its metadata."""
    table = Table(spark, path)
    layout = table.commits.description(table._live()[-1])["layout"]
    return {"plain": Table, "keyed": KeyedTable, "daily": DailyTable}[
        layout.pop("kind")
    ](spark, path, **layout)


class ConnectorTable:
    """A table backed by any Spark data source, such as a warehouse connector.

    Supports only reads and appends. Whether an interrupted append leaves partial data depends on
    the connector.
    """

    SCHEME = "connector://"

    def __init__(self, spark: SparkSession, format: str, options: dict[str, str]):
        self.spark = spark
        self.format = format
        self.options = options

    @classmethod
    def at(cls, spark: SparkSession, uri: str) -> ConnectorTable:
        """Open the table at a URI of the form ``connector://<format>?<option>=<value>&...``."""
        format, _, query_string = uri.removeprefix(cls.SCHEME).partition("?")
        return cls(spark, format, dict(urllib.parse.parse_qsl(query_string)))

    def exists(self) -> bool:
        """Return whether the connector finds the table. Errors other than a missing table propagate."""
        try:
            return bool(self.read().schema)
        except AnalysisException as error:
            if error.getCondition() in (
                "PATH_NOT_FOUND",
                "TABLE_OR_VIEW_NOT_FOUND",
                "UNABLE_TO_INFER_SCHEMA",
            ):
                return False
            raise

    def append(self, rows: DataFrame) -> None:
        rows.write.format(self.format).options(**self.options).mode("append").save()

    def read(self) -> DataFrame:
        return self.spark.read.format(self.format).options(**self.options).load()
