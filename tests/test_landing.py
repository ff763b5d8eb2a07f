import json
import os
from datetime import date

import pytest
from callsieve.sources.landed import LandedFiles
from callsieve.sources.landing import LandingFolder
from callsieve.streaming.ingest import ingest_files
from tests.rows import NOON, collect_by_id, call

FIRST = date(2024, 10, 15)
SECOND = date(2024, 10, 16)
EMPTY = date(2024, 10, 17)

# Synthetic payloads, most deliberately malformed, mapped to (element count, invalid element count).
# None marks a payload that is not a valid JSON array.
BODIES = {
    "[]": (0, 0),
    ' \n[ {}, {"call_id": "a"} ]\n': (2, 0),
    '[{"source_location": "{x}"}, "{}", "\\u007b}", " {}", null, 7, [{}], {"call_duration": 1.0}]': (
        8,
        7,
    ),
    '[{"other": 1, "other": 2}]': (1, 0),
    "": None,
    "null": None,
    "{}": None,
    '"[]"': None,
    "[{}": None,
    "[{},]": None,
    "[{}] x": None,
    "[{}],[{}]": None,
    "[{}]]": None,
    "[NaN]": None,
}


@pytest.fixture
def folder(spark, tmp_path):
    """Create a landing folder with two days of synthetic data, a corrupt file and a file with a non-matching name."""
    path = tmp_path / "landing"
    path.mkdir()
    (path / "calls_2024-10-15_10-00-00").write_text(
        json.dumps([call("a"), 7, call("b", NOON + 60)], indent=1)
    )
    (path / "calls_2024-10-15_10-00-10").write_bytes(b'["\xff"]')
    (path / "calls_2024-10-16_10-00-00").write_text(json.dumps([call("c", NOON + 120)]))
    (path / "backup_calls_2024-10-15_10-00-00").write_text(json.dumps([call("x")]))
    return path


def test_reads_only_files_for_requested_day(spark, folder):
    files = LandingFolder(spark, folder).read([SECOND])
    assert [path.rpartition("/")[2] for path in files.inputFiles()] == [
        "calls_2024-10-16_10-00-00"
    ]


def test_file_index_excludes_other_days(spark, folder):
    files_discovered = (
        spark._jvm.org.apache.spark.metrics.source.HiveCatalogMetrics.METRIC_FILES_DISCOVERED()
    )
    for name in [
        "calls_2024-10-16_{odd},[name]*",
        *[f"calls_2024-10-01_{i}" for i in range(200)],
    ]:
        (folder / name).write_text("[]")
    initial_count = files_discovered.getCount()
    names = {
        row.file_name for row in LandingFolder(spark, folder).read([SECOND]).collect()
    }
    assert names == {"calls_2024-10-16_10-00-00", "calls_2024-10-16_{odd},[name]*"}
    assert files_discovered.getCount() - initial_count == 2


def test_stream_ingests_each_matching_file_exactly_once(spark, folder, tmp_path):
    landed = LandedFiles(spark, tmp_path / "landed")

    def run_ingest():
        ingest_files(
            LandingFolder(spark, folder).read_stream(),
            landed,
            str(tmp_path / "checkpoint"),
        ).catch_up()

    run_ingest()
    (folder / "calls_2024-10-14_late").write_text(json.dumps([call("d")]))
    os.utime(folder / "calls_2024-10-14_late", (NOON, NOON))
    run_ingest()
    run_ingest()
    assert collect_by_id(landed.records(), "element_no") == {
        "a": 1,
        "b": 3,
        "c": 1,
        "d": 1,
    }
    assert landed.rejects().count() == 2
