"""Test exact, line, near-duplicate and substring deduplication against brute force and hand-written cases."""

import random
from collections import defaultdict

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from callsieve.llm import line_dedup, linking, queries, queries_sql, substring_dedup
from callsieve.llm.arrays import mix64, lengths_to_offsets
from callsieve.llm.components import connected_components
from callsieve.llm.exact_dedup import drop_exact_copies, mark_exact_copies
from callsieve.llm.line_dedup import drop_repeated_lines
from callsieve.llm.minhash import Banding, compute_minhash_signatures
from callsieve.llm.near_dedup import near_copy_groups
from callsieve.llm.parity import candidate_pair_mask, parity_sketches
from callsieve.llm.substring_dedup import remove_word_ranges, drop_repeated_passages
from callsieve.operators import joins
from callsieve.sources.scratch import materialize
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    edit_words,
    lowercase_ascii,
    generate_words,
    split_words,
)

FOOTER = "All rights are reserved by us"


def shingles(text):
    words = split_words(lowercase_ascii(text))
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_groups(texts: dict, min_percent: int) -> list[tuple]:
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    labels = {doc_id: doc_id for doc_id in shingle_sets}
    for a, set_a in shingle_sets.items():
        for b, set_b in shingle_sets.items():
            overlap = len(set_a & set_b) if a < b and labels[a] != labels[b] else 0
            if overlap and 100 * overlap >= min_percent * (
                len(set_a) + len(set_b) - overlap
            ):
                low, high = sorted((labels[a], labels[b]))
                labels = {
                    doc_id: low if label == high else label
                    for doc_id, label in labels.items()
                }
    return [
        (doc_id, len(shingle_sets[doc_id]), labels[doc_id], labels[doc_id] == doc_id)
        for doc_id in shingle_sets
    ]


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.exact_duplicates, queries_sql.EXACT_DUPLICATES),
        (queries.repeated_lines, queries_sql.REPEATED_LINES),
    ],
)
def test_query_matches_reference_sql(spark, data_root, tmp_path, query, sql):
    edge_case_docs = documents(
        spark, [(-i, text) for i, text in enumerate(EDGE_CASE_TEXTS * 3, 1)]
    )
    queries.read_documents(spark, data_root / "sf0.01").unionByName(
        edge_case_docs
    ).write.parquet(str(tmp_path / "documents.parquet"))
    conn = duckdb.connect()
    conn.read_parquet(str(tmp_path / "documents.parquet/*.parquet")).create_view(
        "documents"
    )
    assert_same_rows(query(spark, str(tmp_path)).collect(), conn.sql(sql).fetchall())


@pytest.mark.parametrize("content_hash", [F.md5, F.length], ids=["md5", "colliding"])
def test_exact_dedup_compares_bytes_despite_hash_collisions(spark, content_hash):
    docs = documents(
        spark, ["ab", "cd", "ab", "AB", None, "", "xyz", "cd", (None, "ab")]
    )
    marked = mark_exact_copies(docs, content_hash=content_hash).select(
        "doc_id", "keep_id", "group_size", "kept"
    )
    expected = [
        (0, 0, 3),
        (1, 1, 2),
        (2, 0, 3),
        (3, 3, 1),
        (4, 4, 2),
        (5, 4, 2),
        (6, 6, 1),
        (7, 1, 2),
        (None, 0, 3),
    ]
    assert_same_rows(marked.collect(), [(*row, row[0] == row[1]) for row in expected])


def test_keep_largest_id_matches_python_reference(spark):
    rng = random.Random(6)
    lines = [
        FOOTER,
        f" {FOOTER.upper()}\t",
        "short",
        "",
        *[" ".join(generate_words(seed, 6)) for seed in range(60)],
    ]
    long_text = "\n".join(
        [
            FOOTER,
            *[f"line {i} of a text that is longer than a chunk" for i in range(30_000)],
        ]
    )
    texts = [
        long_text,
        long_text,
        *EDGE_CASE_TEXTS * 3,
        *["\n".join(rng.choices(lines, k=rng.randint(1, 3))) for _ in range(90)],
    ]
    docs, texts = documents(spark, texts), [text or "" for text in texts]

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in enumerate(texts):
        for line in text.split("\n"):
            doc_ids_by_line[lowercase_ascii(line).strip(" \t\r\v\f")].add(doc_id)
    marked = mark_exact_copies(docs, keep="largest").select(
        "doc_id", "keep_id", "group_size"
    )
    groups = [
        [other_id for other_id, other_text in enumerate(texts) if other_text == text]
        for text in texts
    ]
    assert_same_rows(
        marked.collect(),
        [(doc_id, max(group), len(group)) for doc_id, group in enumerate(groups)],
    )
    assert collect_by_id(drop_exact_copies(docs, keep="largest")).keys() == set(
        map(max, groups)
    )

    def should_keep(line: str, doc_id: int) -> bool:
        key = lowercase_ascii(line).strip(" \t\r\v\f")
        return (
            len(key) < 20
            or len(doc_ids_by_line[key]) < 3
            or doc_id == max(doc_ids_by_line[key])
        )

    cleaned = dict(
        drop_repeated_lines(docs, keep="largest").select("doc_id", "text").collect()
    )
    assert cleaned == {
        doc_id: "\n".join(
            line for line in text.split("\n") if should_keep(line, doc_id)
        )
        for doc_id, text in enumerate(texts)
    }


def test_drop_exact_copies_deduplicates_identical_rows(spark):
    docs = documents(
        spark,
        [
            (5, "a"),
            (5, "a"),
            (6, "a"),
            (5, "b"),
            (None, "c"),
            (None, "c"),
            (1, None),
            (2, ""),
        ],
    )
    deduplicated = drop_exact_copies(docs).select("doc_id", "text").collect()
    assert_same_rows(deduplicated, [(5, "a"), (5, "b"), (None, "c"), (1, None)])


def test_exact_dedup_plan_has_no_python_operators(spark, data_root):
    plan = (
        queries.exact_duplicates(spark, str(data_root / "sf0.001"))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not any(
        keyword in plan for keyword in ("Python", "Arrow", "Pandas", "ExistingRDD")
    )


@pytest.mark.parametrize("bits_per_key", [32, 0.01])
def test_repeated_lines_are_kept_only_in_first_document(spark, bits_per_key):
    rare_line = "This one is in just two documents"
    short_line = "Too short to count"
    texts = [
        (1, f"{FOOTER}\n{rare_line}\n{FOOTER}\n{short_line}"),
        (2, f" \t{FOOTER.upper()}\r\n{rare_line}\n{rare_line}\n{short_line}"),
        (3, f"{short_line}\n{FOOTER}\n"),
        (3, f"{FOOTER}\nother text, same id"),
        (4, FOOTER),
        (None, FOOTER),
    ]
    cleaned = drop_repeated_lines(documents(spark, texts), bits_per_key=bits_per_key)
    expected = [
        (*texts[0], 4, 0),
        (2, f"{rare_line}\n{rare_line}\n{short_line}", 4, 1),
        (3, f"{short_line}\n", 3, 1),
        (3, "other text, same id", 2, 1),
        (4, "", 1, 1),
        (None, FOOTER, 1, 0),
    ]
    assert_same_rows(
        cleaned.select("doc_id", "text", "n_lines", "n_dropped").collect(), expected
    )


def test_candidate_filters_find_all_duplicate_lines_with_few_false_positives(spark):
    texts = [
        "\n".join(f"line {line} of document {doc_id}" for line in range(2000))
        for doc_id in range(40)
    ]
    texts_with_footers = [
        f"{text}\n{FOOTER} {doc_id % 20}" for doc_id, text in enumerate(texts)
    ]
    keys = materialize(
        line_dedup._hash_lines(documents(spark, texts_with_footers, 8), 20)
    )
    candidates = line_dedup.find_candidate_duplicates(keys, 32).collect()
    assert (
        sum(row.line == 2000 for row in candidates) == 40
        and len(candidates) < 40 + 0.003 * 80_000
    )


def test_line_candidates_normalize_only_ascii_and_ignore_repeats_within_a_document(
    spark,
):
    line = "Über uns und unsere ganze Arbeit"
    texts = [
        line,
        f"\x0b{line.upper()}\x0c",
        line.lower(),
        f"{line}\xa0",
        f"{FOOTER}\n{FOOTER}",
    ]
    candidates = line_dedup.find_candidate_duplicates(
        line_dedup._hash_lines(documents(spark, texts), 20), 640
    )
    assert sorted(row.doc_id for row in candidates.collect()) == [0, 1]


@pytest.mark.parametrize(("size", "shared"), [(1, 1), (3, 2), (40, 30), (3000, 1500)])
def test_minhash_signatures_fill_every_bin_and_estimate_jaccard_similarity(
    size, shared
):
    hashes = mix64(np.arange(200 * 2 * size, dtype=np.uint64)).reshape(200, -1)
    sides = [hashes[:, :size], hashes[:, size - shared : 2 * size - shared]]
    left, right = (
        compute_minhash_signatures(
            side.ravel(), lengths_to_offsets(np.full(200, size)), 64
        )
        for side in sides
    )
    similarity = shared / (2 * size - shared)
    estimates = (left == right).mean(axis=1)
    assert left.max() < 2**64 - 1 and abs(estimates.mean() - similarity) < 0.02
    assert estimates.var() <= 1.3 * similarity * (1 - similarity) / 64


def test_tuned_banding_meets_false_negative_target():
    banding = Banding.tuned(0.85, 1e-6, 32)
    assert (
        banding.bands <= 32
        and banding.miss_chance(0.85) <= 1e-6
        and banding.miss_chance(0.2) > 0.99
    )


def test_connected_components_of_long_chain_and_star(spark):
    chain = random.Random(0).sample(range(300), 300)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])] + [
        (2000, leaf) for leaf in range(1000, 1050)
    ]
    components = connected_components(
        spark.createDataFrame(edges, "node long, root long")
    ).table
    assert dict(components.collect()) == dict.fromkeys(
        range(1, 300), 0
    ) | dict.fromkeys([*range(1001, 1050), 2000], 1000)


def test_near_dedup_handles_threshold_boundary_transitive_matches_and_edge_cases(spark):
    base = generate_words("base", 104)
    chain = generate_words("chain", 200)
    texts = [
        " ".join(base),
        " ".join(base[:89]),
        " ".join(base[16:]),
        "ONE",
        "two words",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    texts += [
        " ".join(edit_words(chain, range(10, 10 * step, 10)))
        for step in (13, 1, 7, 4, 10)
    ]
    result = near_copy_groups(documents(spark, texts), min_percent=85).collect()
    assert_same_rows(result, brute_force_groups(dict(enumerate(texts)), 85))
    labels = {row.doc_id: row.component_id for row in result}
    assert (labels[1], labels[2]) == (0, 2) and len(
        {labels[len(texts) - offset] for offset in range(1, 6)}
    ) == 1


def test_oversized_buckets_miss_no_matches(spark, monkeypatch):
    monkeypatch.setattr(linking, "BLOCK_MEMBERS", 6)
    rng = random.Random(1)
    base = generate_words("crowd", 120)
    passage = generate_words("passage", 150)
    texts = [
        edit_words(base, rng.sample(range(120), rng.randint(0, 3)), rng.choice("xy"))
        for _ in range(120)
    ]
    texts += [
        passage + generate_words(i % 50, 40) + generate_words(-i - 1, 3)
        for i in range(70)
    ]
    texts = [" ".join(words) for words in rng.sample(texts, len(texts))]
    assert_same_rows(
        near_copy_groups(documents(spark, texts), 85).collect(),
        brute_force_groups(dict(enumerate(texts)), 85),
    )


@pytest.fixture
def verified_cells(monkeypatch):
    """Capture the cell DataFrames passed to `_verify`, and shrink blocks so a few dozen texts overflow a bucket."""
    captured, original_verify = [], linking._verify
    monkeypatch.setattr(linking, "BLOCK_MEMBERS", 6)
    monkeypatch.setattr(
        linking,
        "_verify",
        lambda cells, *args: captured.append(cells) or original_verify(cells, *args),
    )
    return captured


def test_templated_pages_are_grouped_without_all_pairs_comparison(
    spark, verified_cells
):
    template = generate_words("template", 174)
    # Each page shares 85% of its shingles with every other (74% Jaccard similarity) and has one near-duplicate.
    texts = [
        " ".join(template + generate_words(i // 2, 29) + generate_words(-i - 1, 1))
        for i in range(160)
    ]
    result = near_copy_groups(documents(spark, texts), 80).collect()
    assert_same_rows(result, brute_force_groups(dict(enumerate(texts)), 80))
    assert sum(row.kept for row in result) == 80
    # A page already matched with its duplicate only needs comparing with the few blocks of unmatched pages.
    first_pass_cells = (
        verified_cells[0]
        .groupBy("pivot", "row", "column")
        .agg(F.collect_set("node"))
        .collect()
    )
    matched = {
        node for *_, nodes in first_pass_cells for node in nodes if node ^ 1 in nodes
    }
    cell_counts = [
        row
        for cells in verified_cells[1:]
        for row in cells.groupBy("pivot", "node").count().collect()
    ]
    assert len(matched) > 140 and all(
        count <= (160 - len(matched)) / 6 + 2
        for _, node, count in cell_counts
        if node in matched
    )


def test_match_at_exact_threshold_is_found_in_oversized_bucket(spark, verified_cells):
    template = generate_words("template", 164)
    # Only the template-only page matches pages with 40 unique words, at exactly 80%. Pages with more match nothing.
    unique_word_counts = [40 + i % 3 for i in range(150)] + [0]
    texts = [
        " ".join(template + generate_words(i, count))
        for i, count in enumerate(unique_word_counts)
    ]
    result = near_copy_groups(documents(spark, texts), 80).collect()
    assert_same_rows(result, brute_force_groups(dict(enumerate(texts)), 80))
    assert sum(row.kept for row in result) == 101
    assert {unique_word_counts[row.node] for row in verified_cells[1].collect()} == {
        0,
        40,
    }


def test_verification_cost_scales_linearly_for_templated_pages(spark, monkeypatch):
    row_counts, original_verify = [], linking._verify
    monkeypatch.setattr(linking, "BLOCK_MEMBERS", 32)
    monkeypatch.setattr(
        linking,
        "_verify",
        lambda cells, *args: row_counts.append(cells.count())
        or original_verify(cells, *args),
    )
    rng = random.Random(2)
    template = " ".join(
        edit_words(generate_words("listing", 200), range(20, 200, 20), "{}")
    )
    totals = []
    for n_pages in (1000, 2000):
        # Fill each of the template's nine placeholders with one of 60 values.
        pages = [template.format(*rng.choices(range(60), k=9)) for _ in range(n_pages)]
        near_duplicates = [f"{page} again" for page in pages[::20]]
        assert (
            near_copy_groups(documents(spark, pages + near_duplicates), 85)
            .where("kept")
            .count()
            == n_pages
        )
        totals.append(sum(row_counts) - sum(totals))
    assert totals[1] < 2.3 * totals[0]


def test_parity_sketches_keep_all_similar_pairs_with_few_false_positives():
    rng = np.random.default_rng(7)
    hashes = rng.integers(-(2**63), 2**63, 700)
    hash_sets = sorted(
        (hashes[:size][rng.random(size) < 0.95] for size in rng.integers(20, 700, 300)),
        key=len,
    )
    sizes = np.array([len(hash_set) for hash_set in hash_sets])
    membership = np.array([np.isin(hashes, hash_set) for hash_set in hash_sets], float)
    overlaps = membership @ membership.T
    similarity = overlaps / (sizes[:, None] + sizes - overlaps)
    is_candidate = candidate_pair_mask(
        parity_sketches(np.concatenate(hash_sets), lengths_to_offsets(sizes)), sizes, 80
    )
    assert (
        is_candidate[similarity >= 0.8].all()
        and is_candidate[similarity < 0.72].mean() < 0.01
    )


def test_near_duplicates_query_matches_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    texts = {
        row.doc_id: row.text
        for row in queries.read_documents(spark, data_dir).collect()
    }
    assert_same_rows(
        queries.near_duplicates(spark, data_dir).collect(),
        brute_force_groups(texts, 85),
    )


def test_repeated_passages_are_removed_at_any_position(spark):
    passage = " ".join(generate_words("p", 50))
    paragraph = generate_words("q", 100)
    short_passage = " ".join(generate_words("s", 49))
    unique = [" ".join(generate_words(seed, 70)) for seed in range(12)]
    reformatted = passage.upper().replace(" ", "\n", 3)
    texts = [
        f"{unique[0]} {passage} {unique[1]}\n{' '.join(paragraph)}\n{short_passage}",
        f"{unique[2]} {passage} {unique[3]}",
        f"{unique[4]} {reformatted}\n{unique[5]}",
        f"{unique[6]}\n{' '.join(edit_words(paragraph, [33, 66]))}\n{unique[7]}",
        f"{unique[8]} {short_passage} {unique[9]}",
        f"{unique[10]}\n{unique[10]}",
        passage,
        None,
    ]
    rows = collect_by_id(
        drop_repeated_passages(documents(spark, [*texts, (None, passage)]))
    )
    expected = [
        texts[0],
        f"{unique[2]} {unique[3]}",
        f"{unique[4]}\n{unique[5]}",
        f"{unique[6]}\n{unique[7]}",
        texts[4],
        texts[5],
        "",
        None,
    ]
    assert [rows[doc_id].text for doc_id in range(8)] == expected and rows[
        None
    ].text == passage
    assert [rows[doc_id].n_removed_words for doc_id in range(8)] == [
        0,
        50,
        50,
        100,
        0,
        0,
        50,
        0,
    ]
    assert [tuple(span) for span in rows[1].removed] == [(70, 120)]


def test_removes_every_50_word_window_seen_in_an_earlier_document(spark, data_root):
    docs = queries.read_documents(spark, data_root / "sf0.01")
    rows = collect_by_id(drop_repeated_passages(docs))
    seen = set()
    duplicate_positions = defaultdict(set)
    for doc_id, row in sorted(collect_by_id(docs).items()):
        words = split_words(lowercase_ascii(row.text))
        windows = [hash(tuple(words[i : i + 50])) for i in range(len(words) - 49)]
        duplicate_positions[doc_id].update(
            pos
            for i, window in enumerate(windows)
            if window in seen
            for pos in range(i, i + 50)
        )
        seen.update(windows)
        assert duplicate_positions[doc_id] <= {
            pos for span in rows[doc_id].removed for pos in range(*span)
        }
        assert (
            len(split_words(rows[doc_id].text))
            == len(words) - rows[doc_id].n_removed_words
        )
    fuzzy_only_ids = [
        doc_id
        for doc_id, row in rows.items()
        if row.removed and not duplicate_positions[doc_id]
    ]
    assert any(duplicate_positions.values()) and len(fuzzy_only_ids) < 0.01 * len(rows)


@pytest.mark.parametrize("hot", [False, True], ids=["plain", "hot passages"])
def test_removed_words_match_brute_force(spark, monkeypatch, hot):
    hot_keys = []
    find_hot_keys = substring_dedup.hot_keys_in_sample
    monkeypatch.setattr(
        substring_dedup,
        "hot_keys_in_sample",
        lambda df: hot_keys.append(find_hot_keys(df)) or hot_keys[-1],
    )
    if hot:
        monkeypatch.setattr(substring_dedup, "SAMPLE_SHARE", 1.0)
        monkeypatch.setattr(joins, "HOT_KEY_ROWS", 300)
    rng = random.Random(8)
    originals = [generate_words(seed, 50 + 3 * seed) for seed in range(40)]

    def make_paragraph(index: int) -> str:
        words = rng.choice(originals)
        words = edit_words(
            words, rng.sample(range(len(words)), rng.randint(0, 3)), index
        )
        return " ".join(
            generate_words(f"lead {index}", rng.choice([0, 0, 4, 60])) + words
        )

    texts = ["\n".join(make_paragraph(3 * i + j) for j in range(3)) for i in range(110)]
    texts.insert(
        50,
        f"{' '.join(generate_words('long', 180_000))} {make_paragraph(-1)}\n{make_paragraph(-2)}",
    )
    paragraphs = []
    seen = set()
    expected = defaultdict(set)
    for doc_id, text in enumerate(texts):
        words, start = split_words(text), 0
        windows = [hash(tuple(words[i : i + 50])) for i in range(len(words) - 49)]
        expected[doc_id].update(
            *[range(i, i + 50) for i, window in enumerate(windows) if window in seen]
        )
        seen.update(windows)
        for line in text.split("\n"):
            paragraphs.append(
                (doc_id, range(start, start := start + len(split_words(line))), line)
            )
    groups = brute_force_groups(
        {i: line for i, (*_, line) in enumerate(paragraphs)}, 80
    )
    near_duplicates = [
        paragraph
        for paragraph, (_, _, root, _) in zip(paragraphs, groups)
        if paragraphs[root][0] != paragraph[0]
    ]
    assert (
        sum(
            not expected[doc_id].issuperset(positions)
            for doc_id, positions, _ in near_duplicates
        )
        > 50
    )
    for doc_id, positions, _ in near_duplicates:
        expected[doc_id].update(positions)

    removed_spans = (
        drop_repeated_passages(documents(spark, texts, 4))
        .select("doc_id", "removed")
        .collect()
    )
    assert {
        doc_id: {pos for span in spans for pos in range(*span)}
        for doc_id, spans in removed_spans
    } == expected
    assert [keys is not None for keys in hot_keys] == [hot, hot]


def test_remove_word_ranges_preserves_line_break():
    assert remove_word_ranges(" a b c\nd e  f g ", [0, 2, 6], [1, 3, 7]) == "b\nd e  f"
