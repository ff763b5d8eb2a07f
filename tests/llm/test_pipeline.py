"""Test the pipeline end to end, and every operator and stage on empty and edge-case inputs."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from callsieve.llm import queries
from callsieve.llm.bpe import encode_texts
from callsieve.llm.exact_dedup import mark_exact_copies
from callsieve.llm.jaccard_join import jaccard_components
from callsieve.llm.language import LanguageModel
from callsieve.llm.line_dedup import drop_repeated_lines
from callsieve.llm.near_dedup import near_copy_groups
from callsieve.llm.packing import pack_documents
from callsieve.llm.quality import judge_quality
from callsieve.llm.sharding import assign_shards
from callsieve.llm.substring_dedup import drop_repeated_passages
from callsieve.llm.token_files import read_token_files, write_token_files
from callsieve.llm.tokenizer import resolve_vocabulary_path
from callsieve.operators import joins
from callsieve.sources.scratch import materialize, scratch_path
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    EDGE_CASE_TEXTS,
    SCHEMA,
    collect_by_id,
    documents,
    edit_words,
    generate_words,
)


def through_token_files(docs):
    path = scratch_path(docs.sparkSession)
    write_token_files(docs, path, resolve_vocabulary_path(queries.TOKENIZER_FILE))
    return read_token_files(docs.sparkSession, path)


# Each operator returns one row per input row.
OPERATORS = {
    "token_files": through_token_files,
    "near_dedup": near_copy_groups,
    "jaccard_join": jaccard_components,
    "line_dedup": drop_repeated_lines,
    "language": lambda docs: LanguageModel.fit(docs).identify(docs),
    "packing": lambda docs: pack_documents(
        docs, resolve_vocabulary_path(queries.TOKENIZER_FILE)
    ).filter("start = 0"),
    "exact_dedup": mark_exact_copies,
    "quality": judge_quality,
    "substring_dedup": drop_repeated_passages,
    "sharding": lambda docs: assign_shards(docs, 4),
    "bpe": lambda docs: encode_texts(
        docs,
        resolve_vocabulary_path(queries.MULTILINGUAL_RANKS_FILE),
        decode_again=True,
    ),
}

# Input columns that an operator overwrites because it outputs a column with the same name.
ADDED_COLUMNS = {
    "language": ["score"],
    "exact_dedup": ["kept"],
    "sharding": ["shard", "slot"],
}

# Stages that return documents. The final stage is excluded because it is the packing operator itself.
STAGES = {stage.__name__: stage for _, stage in corpus_pipeline.STAGES[:-1]}


@pytest.fixture(scope="module")
def unruly(spark):
    """Return documents with nulls, duplicate rows and IDs, a multi-chunk text, invalid UTF-8 and column name clashes."""
    shared_text = " ".join(generate_words("shared", 80))
    rows = [
        (doc_id, text, "en", "site", 1) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [(20, shared_text, "en", "site", 1)] * 2 + [
        (20, "same id", "de", None, None),
        (21, f"{shared_text} more", None, "", 0),
    ]
    rows += [(None, shared_text, None, None, None), (None, None, None, None, None)]
    rows += [
        (-(2**63), " ".join(generate_words("long", 20_000) * 26), "en", "site", 1),
        (2**63 - 1, shared_text, "en", "site", 1),
    ]
    invalid_utf8_df = spark.sql("SELECT 30L, string(X'61FF62'), 'en', 'site', 3L")
    docs = spark.createDataFrame(rows, SCHEMA).union(invalid_utf8_df).coalesce(3)
    return materialize(docs.withColumns(dict.fromkeys(CLASHING_COLUMNS, F.lit("mine"))))


@pytest.fixture(scope="module")
def results(spark, unruly):
    """Yield futures for the materialized output of every operator and stage on the empty and edge-case inputs.

    Jobs run concurrently because a single job leaves most cores idle.
    """

    def run_step(name, docs):
        return materialize(
            OPERATORS[name](docs)
            if name in OPERATORS
            else STAGES[name](spark, docs, "")
        )

    inputs = {"empty": materialize(unruly.limit(0)), "unruly": unruly}
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (name, input_name): pool.submit(run_step, name, docs)
        for input_name, docs in inputs.items()
        for name in OPERATORS | STAGES
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", OPERATORS | STAGES)
def test_empty_input_returns_empty_result(results, name):
    assert results[name, "empty"].result().collect() == []


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_preserves_all_edge_case_rows(results, unruly, name):
    result = results[name, "unruly"].result()
    assert (
        result.select("doc_id").sort("doc_id").collect()
        == unruly.select("doc_id").sort("doc_id").collect()
    )
    if "salt" in result.columns:
        passthrough_columns = [
            column
            for column in CLASHING_COLUMNS
            if column not in ADDED_COLUMNS.get(name, ())
        ]
        assert result.select(*passthrough_columns).distinct().collect() == [
            ("mine",) * len(passthrough_columns)
        ]


def test_multi_chunk_text_is_not_truncated(results):
    def get_long_text_row(name):
        return (
            results[name, "unruly"]
            .result()
            .filter(F.col("doc_id") == -(2**63))
            .drop("text")
            .first()
        )

    assert (
        get_long_text_row("near_dedup").n_shingles
        == get_long_text_row("jaccard_join").n_shingles
        == 20_000
    )
    assert (
        get_long_text_row("quality").n_words
        == get_long_text_row("quality").n_repeat_words
        == 26 * 20_000
    )
    assert get_long_text_row("bpe").decoded == " ".join(
        generate_words("long", 20_000) * 26
    )
    assert (
        get_long_text_row("token_files").n_tokens
        == get_long_text_row("packing").doc_tokens
        > 26 * 20_000
    )
    assert get_long_text_row("language").languages == ["en"]


@pytest.mark.parametrize("name", STAGES)
def test_stage_preserves_schema_of_edge_case_input(results, unruly, name):
    result = results[name, "unruly"].result()
    assert result.dtypes == unruly.dtypes and 0 < result.count() < unruly.count()
    assert result.select(*CLASHING_COLUMNS).distinct().collect() == [
        ("mine",) * len(CLASHING_COLUMNS)
    ]


def test_unlabeled_corpus_keeps_texts_and_logs_skipped_language_filter(spark, caplog):
    docs = documents(spark, ["some words", "404", None]).withColumn(
        "lang", F.lit(None).cast("string")
    )
    assert list(collect_by_id(corpus_pipeline.identify_language(spark, docs, ""))) == [
        0
    ]
    assert "no language is filtered" in caplog.text


def test_operator_leaves_session_config_unchanged(spark):
    session = spark.newSession()
    session.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    original_conf = session.conf.getAll
    judge_quality(documents(session, ["some words"], 1)).collect()
    assert session.conf.getAll == original_conf


def test_pipeline_handles_empty_input_and_cleans_up_scratch_space(
    spark, tmp_path, monkeypatch
):
    documents(spark, [], 1).write.parquet(str(tmp_path / "documents.parquet"))
    monkeypatch.setattr(
        "callsieve.sources.scratch.shared_folder", lambda _: str(tmp_path / "shared")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
    assert len(list(tmp_path.glob("shared/*/*/_SUCCESS"))) == 1


def test_passage_removal_uses_single_udf_pass(spark, capsys):
    corpus_pipeline.remove_repeated_passages(
        spark, documents(spark, [" ".join(generate_words("twice", 60))] * 2), ""
    ).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


@pytest.mark.parametrize(
    "broadcast_bytes", [joins.BROADCAST_BYTES, -1], ids=["broadcast", "shuffled"]
)
def test_pipeline_applies_every_stage(spark, tmp_path, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    original = generate_words("first", 200)
    unique = generate_words("own", 150)
    clean = generate_words("clean", 90)
    texts = [
        original,
        ["404"],
        original,
        edit_words(original, [100]),
        unique + original[20:90],
        clean,
    ]
    documents(spark, [" ".join(words) for words in texts]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected_docs = documents(
        spark, [(0, " ".join(original)), (4, " ".join(unique)), (5, " ".join(clean))]
    )
    expected = {
        doc_id: row.ids
        for doc_id, row in collect_by_id(through_token_files(expected_docs)).items()
    }
    packed = dict.fromkeys(expected, b"")
    for segment in corpus_pipeline.run(spark, str(tmp_path)).sort("start").collect():
        packed[segment.doc_id] += segment.ids
    assert packed == expected
