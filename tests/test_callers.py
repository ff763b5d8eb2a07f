"""Test caller operators against brute-force pairwise searches, using robocall data far denser than normal traffic."""

import random
from collections import namedtuple

import pytest

from callsieve.functions.times import DAY
from callsieve.operators import redials
from callsieve.operators.callers import count_overlaps, measure_velocity
from callsieve.operators.redials import link_redials
from callsieve.rules import EnrichmentRules
from tests.rows import collect_by_id, make_df

SCHEMA = "call_id string, source_no string, destination_number string, start_second bigint, call_duration bigint"
Call = namedtuple("Call", "id caller to start duration")

MIDNIGHT = 20_000 * DAY


def generate_robocalls(span: int) -> list[Call]:
    """Generate calls within `span` seconds of midnight, with durations near the redial band boundaries."""
    rng = random.Random(span)
    return [
        Call(
            f"{rng.randrange(10**6)}-{i}",
            "machine" if i % 10 else "person",
            rng.choice(["a", "a", "a", "b", str(i % 40), None]),
            MIDNIGHT + rng.randint(-span, span),
            rng.choice([rng.randint(-12, 12), rng.randint(50, 140)]),
        )
        for i in range(700)
    ]


@pytest.mark.parametrize(
    ("gap", "tolerance"), [((30, 300), 10), ((1, 1), 0), ((900, 3600), 64)]
)
def test_redials(spark, gap, tolerance):
    calls = generate_robocalls(span=gap[1] * 5)
    expected = {}
    for call in calls:
        candidates = [
            (call.start - other.start, other.id)
            for other in calls
            if call.to is not None
            and (other.caller, other.to) == (call.caller, call.to)
            if gap[0] <= call.start - other.start <= gap[1]
            and abs(call.duration - other.duration) <= tolerance
        ]
        if candidates:
            expected[call.id] = min(candidates)
    result_df = link_redials(
        make_df(spark, calls, SCHEMA, partitions=3), gap, tolerance
    )
    assert (
        expected
        and collect_by_id(result_df, "gap_seconds", "original_call_id") == expected
    )


def test_redials_prune_and_repartition_candidates_before_sorting(spark, monkeypatch):
    link_dfs = []
    monkeypatch.setattr(
        redials,
        "lookup",
        lambda calls_df, links_df, *_: link_dfs.append(links_df)
        or calls_df.join(links_df),
    )
    calls = [
        Call(f"{pair}-{attempt}", "a", str(pair), MIDNIGHT + 60 * attempt, 30)
        for pair in range(50)
        for attempt in (1, 2)
    ]
    link_redials(make_df(spark, calls, SCHEMA))
    assert len(link_dfs[0].collect()) == 50
    plan = link_dfs[0]._jdf.queryExecution().executedPlan().finalPhysicalPlan()
    while plan.nodeName() != "ShuffleQueryStage":
        plan = (
            plan.plan()
            if plan.nodeName().endswith("QueryStage")
            else plan.children().head()
        )
    assert "matches" in plan.plan().outputPartitioning().toString()
    assert plan.plan().metrics().apply("shuffleRecordsWritten").value() == 2 * len(
        calls
    )


@pytest.mark.parametrize("limit", [0, 60, 7200, 2 * DAY])
def test_velocity(spark, limit):
    calls = generate_robocalls(span=limit * 3 + 5)
    expected = {}
    for call in calls:
        recent_calls = [
            other
            for other in calls
            if other.caller == call.caller and 0 <= call.start - other.start <= limit
        ]
        destinations = {other.to for other in recent_calls} - {None}
        expected[call.id] = (
            len(recent_calls),
            len(destinations),
            sum(other.duration for other in recent_calls),
        )
    result_df = measure_velocity(
        make_df(spark, calls, SCHEMA, partitions=3),
        EnrichmentRules(repeat_seconds=limit),
    )
    assert (
        collect_by_id(result_df, "n_calls", "n_destinations", "total_duration")
        == expected
    )


def test_overlaps(spark, many_partitions):
    calls = [
        *generate_robocalls(span=200),
        Call("endless", "person", "a", MIDNIGHT, 2**63 - 1),
    ]
    positive_duration_calls = [call for call in calls if call.duration > 0]
    overlap_counts = {
        call.id: sum(
            (other.start, other.id) < (call.start, call.id)
            and call.start < other.start + other.duration
            for other in positive_duration_calls
            if other.caller == call.caller
        )
        for call in positive_duration_calls
    }
    result_df = count_overlaps(make_df(spark, calls, SCHEMA, partitions=3))
    assert collect_by_id(result_df, "n_running") == {
        call_id: count for call_id, count in overlap_counts.items() if count
    }
