"""Tests that oversized buckets of templated pages are split without losing near-duplicate links."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from callsieve.llm import crowds, linking
from callsieve.llm.minhash import Banding
from callsieve.sources.scratch import materialize
from tests.rows import make_df


def generate_listing_pages(count: int) -> list[set[int]]:
    """Generate shingle sets from a template with nine slots of sixty possible values each.

    Some pages differ in only a few slots, and some leave slots empty.
    """
    rng = random.Random(count)
    slot_values = [[rng.randrange(60) for _ in range(9)] for _ in range(count)]
    for n_changed in (1, 3, 4, 4, 4, 5) * 10:
        changed_slots = rng.sample(range(9), n_changed)
        slot_values.append(
            [
                (value + (slot in changed_slots)) % 60
                for slot, value in enumerate(rng.choice(slot_values))
            ]
        )
    slot_values += [rng.choice(slot_values)[:n_filled] for n_filled in (2, 4, 6, 8)]
    starts = [
        [151 + 5 * (60 * slot + value) for slot, value in enumerate(values)]
        for values in slot_values
    ]
    return [
        set(range(151)).union(*[range(start, start + 5) for start in page])
        for page in starts
    ]


def brute_force_components(
    shingle_sets: list[set[int]], min_percent: int
) -> dict[int, int]:
    masks, labels = [
        sum(1 << shingle for shingle in page) for page in shingle_sets
    ], list(range(len(shingle_sets)))
    for (a, mask_a), (b, mask_b) in itertools.combinations(enumerate(masks), 2):
        if (
            100 * (mask_a & mask_b).bit_count()
            >= min_percent * (mask_a | mask_b).bit_count()
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return {node: root for node, root in enumerate(labels) if node != root}


def test_oversized_bucket_is_clustered_with_bounded_cells_per_page(spark, monkeypatch):
    monkeypatch.setattr(linking, "BLOCK_MEMBERS", 2)
    screen, cell_counts = linking._screen, []
    monkeypatch.setattr(
        linking,
        "_screen",
        lambda cells, *args: cell_counts.append(cells.count()) or screen(cells, *args),
    )
    pages = generate_listing_pages(1600)
    hashes = [
        random.Random(shingle).getrandbits(63) for shingle in range(151 + 5 * 60 * 9)
    ]
    rows = [
        (node, [hashes[shingle] for shingle in page]) for node, page in enumerate(pages)
    ]
    shingles = materialize(make_df(spark, rows, "node long, shingles array<long>"))
    members = materialize(
        shingles.selectExpr("0L AS pivot", "node", "bigint(size(shingles)) AS size")
    )

    actual = linking.cluster_bucket_members(
        members, shingles, make_df(spark, [], "node long, root long"), 80, 1e-6
    )
    expected = brute_force_components(pages, 80)
    assert len(expected) > 50 and dict(actual.table.collect()) == expected
    # Comparing all block pairs would put each page in 208 cells. Banding puts it in one cell for some of its 118 bands.
    assert cell_counts[-1] < 80 * len(pages)


def test_larger_buckets_use_more_rows_per_band_at_same_false_negative_rate(spark):
    bandings = {rows: Banding.with_rows(rows, 1 / 3, 1e-6) for rows in range(2, 7)}
    assert [
        banding.miss_chance(1 / 3) for banding in bandings.values()
    ] == pytest.approx([9.5e-7] * 5, abs=5e-8)
    bucket_sizes = make_df(spark, [(117,), (118,), (2000,), (500_000,)], "blocks long")
    rows_per_band = bucket_sizes.select(
        "blocks", crowds._choose_rows_per_band(F.col("blocks"), bandings)
    )
    assert dict(rows_per_band.collect()) == {117: None, 118: 2, 2000: 3, 500_000: 5}
