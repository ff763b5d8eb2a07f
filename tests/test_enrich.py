import math

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from callsieve import schemas
from callsieve.operators.deliveries import deduplicate_deliveries, with_start_second
from callsieve.operators.enrich import enrich
from callsieve.operators.labels import generate_synthetic_labels, with_split
from callsieve.operators.repeats import with_previous_call
from callsieve.rules import EnrichmentRules
from tests.compare import assert_same_rows
from tests.rows import (
    NOON,
    collect_by_id,
    call,
    make_delivery,
    make_df,
    to_utc_datetime,
)


def enrich_calls(spark, calls, **options):
    return enrich(
        make_df(spark, calls, schemas.CALL_SCHEMA), tie_breakers=(), **options
    )


def test_duration_bounds_are_inclusive_and_null_duration_is_very_long(spark):
    expected = {
        -1: "Short",
        0: "Short",
        300: "Short",
        301: "Medium",
        600: "Medium",
        601: "Long",
        1200: "Long",
    }
    expected |= {1201: "Very Long", None: "Very Long"}
    result = enrich_calls(
        spark, [call(str(duration), duration=duration) for duration in expected]
    )
    assert (
        dict(result.select("call_duration", "call_duration_category").collect())
        == expected
    )


def test_area_code_is_first_three_ascii_digits(spark):
    expected = {
        "(415)555-0100": "415",
        "+1-415-555-0100": "415",
        "415.555.0100x123": "415",
        "001-415-555-0100": "001",
    }
    expected |= {"12-34": "", "": "", "４１５-55": "", None: None}
    result = enrich_calls(
        spark, [call(str(i), caller=number) for i, number in enumerate(expected)]
    )
    assert dict(result.select("source_no", "source_area_code").collect()) == expected


@pytest.mark.parametrize("session_zone", ["UTC", "Europe/Berlin", "America/New_York"])
def test_hour_of_day_uses_berlin_time_across_dst_transitions(
    spark, configure, session_zone
):
    configure({"spark.sql.session.timeZone": session_zone})
    expected = {
        1705280399.999: ("2024-01-15 00:59:59", 1, "no"),
        1705280400: ("2024-01-15 01:00:00", 2, "yes"),
        1705291199: ("2024-01-15 03:59:59", 4, "yes"),
        1705291200: ("2024-01-15 04:00:00", 5, "no"),
        1710037800: ("2024-03-10 02:30:00", 3, "yes"),
        1711846799: ("2024-03-31 00:59:59", 1, "no"),
        1711846800: ("2024-03-31 01:00:00", 3, "yes"),
        1711852200: ("2024-03-31 02:30:00", 4, "yes"),
        1729989000: ("2024-10-27 00:30:00", 2, "yes"),
        1729992600: ("2024-10-27 01:30:00", 2, "yes"),
        None: (None, None, "no"),
        math.nan: (None, None, "no"),
        1e18: (None, None, "no"),
    }
    result = enrich_calls(spark, [call(str(start), start) for start in expected])
    assert collect_by_id(result, "start_time", "hour_of_day", "is_odd_hour") == {
        str(k): v for k, v in expected.items()
    }


def test_repeat_boundaries(spark):
    cases = {
        "r1": ("A", 1000.1, None, "no"),
        "r2": ("A", 8200.9, 7200, "yes"),
        "r3": ("A", 15401.0, 7201, "no"),
        "r4": ("B", 1000.9, None, "no"),
        "r5": ("B", 1000.1, 0, "yes"),
        "r6": (None, 1000.0, None, "no"),
        "r7": (None, 1060.0, 60, "yes"),
        "r8": ("C", None, None, "no"),
        "r9": ("C", 1000.0, None, "no"),
    }
    result = enrich_calls(
        spark,
        [
            call(call_id, start, caller)
            for call_id, (caller, start, *_) in cases.items()
        ],
    )
    assert collect_by_id(with_previous_call(result), "time_diff", "is_repeated") == {
        k: v[2:] for k, v in cases.items()
    }


def test_all_but_one_duplicate_row_is_flagged_as_repeated(spark):
    result = enrich(
        make_df(spark, [call("same")] * 500, schemas.CALL_SCHEMA, partitions=7)
    )
    assert dict(result.groupBy("is_repeated").count().collect()) == {
        "no": 1,
        "yes": 499,
    }


@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    rows=st.lists(
        st.tuples(
            st.sampled_from("abc"),
            st.sampled_from(["A", "B", None]),
            st.none() | st.integers(0, 60),
        ),
        min_size=30,
        max_size=60,
    ),
    limit=st.integers(0, 9),
)
def test_repeat_flags_match_brute_force(spark, rows, limit):
    def is_repeated(index):
        call_id, caller, start = rows[index]
        return start is not None and any(
            other_caller == caller
            and (other_start, other_id, other_index) < (start, call_id, index)
            for other_index, (other_id, other_caller, other_start) in enumerate(rows)
            if other_start is not None and start - other_start <= limit
        )

    calls = make_df(
        spark,
        [call(call_id, start, caller) for call_id, caller, start in rows],
        schemas.CALL_SCHEMA,
        partitions=3,
    )
    result = enrich(calls, rules=EnrichmentRules(repeat_seconds=limit))
    expected = [
        (*row, "yes" if is_repeated(index) else "no") for index, row in enumerate(rows)
    ]
    assert_same_rows(
        result.select("call_id", "source_no", "start_second", "is_repeated").collect(),
        expected,
    )


def test_all_enrichment_rules_are_configurable(spark):
    rules = EnrichmentRules(
        "Asia/Kolkata", (15, 15), 10, ((5, "Tiny"),), "Other", r"-(\d{4})"
    )
    result = enrich_calls(
        spark, [call("a", duration=5), call("b", NOON + 11, duration=6)], rules=rules
    )
    columns = (
        "hour_of_day",
        "is_odd_hour",
        "is_repeated",
        "call_duration_category",
        "source_area_code",
    )
    assert collect_by_id(result, *columns) == {
        "a": (15, "yes", "no", "Tiny", "0100"),
        "b": (15, "yes", "no", "Other", "0100"),
    }


def test_deduplication_preserves_nulls_in_first_delivery(spark):
    rows = [
        make_delivery("a", ingested=NOON + 5, duration=9),
        make_delivery("a", start=None, duration=None),
        make_delivery(None),
    ]
    deduplicated = with_start_second(
        deduplicate_deliveries(make_df(spark, rows, partitions=3))
    )
    assert collect_by_id(
        deduplicated, "call_duration", "start_second", "ingested_at"
    ) == {"a": (None, None, to_utc_datetime(NOON))}


def test_synthetic_label_depends_on_flags_and_one_random_draw_per_id(spark):
    flags = [
        ("c0000000000", repeated, odd_hour)
        for repeated in ("yes", "no")
        for odd_hour in ("yes", "no")
    ]
    labelled = generate_synthetic_labels(
        make_df(spark, flags, "call_id string, is_repeated string, is_odd_hour string")
    )
    # The pseudo-random value for this call_id is 0.7756.
    assert dict(labelled.select("scam_chance", "scam_flag").collect()) == {
        0.9: 1,
        0.5: 0,
        0.3: 0,
        0.15: 0,
    }


def test_split_is_independent_of_other_rows_and_partitioning(spark):
    ids = spark.range(5000).selectExpr("string(id) AS call_id")
    all_splits = collect_by_id(with_split(ids), "split")
    subset_splits = collect_by_id(
        with_split(ids.filter("length(call_id) = 3").repartition(5)), "split"
    )
    assert subset_splits.items() <= all_splits.items()
    assert list(all_splits.values()).count("train") == pytest.approx(4000, abs=100)
