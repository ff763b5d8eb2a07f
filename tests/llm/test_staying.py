"""Test the query plans used for large corpora, where no lookup table is small enough to broadcast."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameWriter

from callsieve.llm import line_dedup
from callsieve.llm.exact_dedup import drop_exact_copies, mark_exact_copies
from callsieve.llm.near_dedup import drop_near_copies
from callsieve.llm.staying import StayingRows
from callsieve.llm.substring_dedup import drop_repeated_passages
from callsieve.operators import joins
from callsieve.sources.scratch import materialize
from tests.compare import assert_same_rows
from tests.llm.corpus import documents, edit_words, generate_words


@pytest.fixture(autouse=True)
def nothing_is_small(configure, monkeypatch):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)


def get_shuffle_columns(df, data_type: str = "") -> list[set[str]]:
    """Return the column and nested field names of each shuffle in the plan, optionally filtered by data type."""

    def walk(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            yield from walk(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            yield from walk(node.plan())
        elif node.nodeName() == "Exchange":
            yield set(re.findall(rf"(\w+):{data_type}", node.schema().catalogString()))
        for i in range(node.children().size()):
            yield from walk(node.children().apply(i))

    return list(walk(df._jdf.queryExecution().executedPlan()))


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_lookup_join_does_not_shuffle_left_rows(spark, how):
    left_df = spark.range(0, 3000, 1, 20).selectExpr(
        "if(id % 3 = 0, 7, nullif(id % 500, 1)) AS key", "string(id) AS text"
    )
    lookup_df = spark.range(0, 600, 7).selectExpr(
        "id AS key", "nullif(id, 14) AS answer"
    )
    joined_df = StayingRows(left_df).join(joins.LookupTable(lookup_df), ["key"], how)
    assert_same_rows(joined_df.collect(), left_df.join(lookup_df, "key", how).collect())
    assert get_shuffle_columns(joined_df) and not any(
        "text" in columns for columns in get_shuffle_columns(joined_df)
    )
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_candidate_search_does_not_shuffle_keys_or_doc_ids(spark):
    keys_df = line_dedup._hash_lines(
        documents(spark, ["a line that is long enough\nand another one like it"] * 3),
        20,
    )
    candidates_df = line_dedup.find_candidate_duplicates(keys_df, 32)
    assert len(candidates_df.collect()) == 6
    assert get_shuffle_columns(candidates_df) and not any(
        {"key", "doc_id"} & columns for columns in get_shuffle_columns(candidates_df)
    )


def test_text_is_shuffled_only_once_to_verify_exact_duplicates(spark, monkeypatch):
    base_words = generate_words("first", 120)
    unique_words = generate_words("own", 70)
    texts = [
        " ".join(words)
        for words in (
            base_words,
            base_words,
            base_words,
            edit_words(base_words, [60]),
            unique_words + base_words[:60],
        )
    ]
    docs_df = materialize(documents(spark, texts, 2))
    text_shuffles = []
    original_write = DataFrameWriter.parquet

    def get_text_shuffles(df) -> list[set[str]]:
        # Ignore "collided": it is null unless two different texts have the same hash.
        return [
            columns
            for columns in get_shuffle_columns(df, "string")
            if columns - {"collided"}
        ]

    def write_spy(writer, *args):
        text_shuffles.extend(get_text_shuffles(writer._df))
        original_write(writer, *args)

    def count_remaining_words(operator) -> dict:
        return dict(
            materialize(operator(docs_df))
            .select("doc_id", F.regexp_count("text", F.lit(r"\S+")))
            .collect()
        )

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    operators = line_dedup.drop_repeated_lines, drop_near_copies, drop_repeated_passages
    with ThreadPoolExecutor() as pool:
        after_line_dedup, after_near_dedup, after_passage_dedup = pool.map(
            count_remaining_words, operators
        )
    assert after_line_dedup == {
        0: 120,
        1: 0,
        2: 0,
        3: 120,
        4: 130,
    } and after_near_dedup == {0: 120, 4: 130}
    assert (
        after_passage_dedup == {0: 120, 1: 0, 2: 0, 3: 0, 4: 70} and not text_shuffles
    )
    assert (
        count_remaining_words(drop_exact_copies).keys() == {0, 3, 4}
        and len(text_shuffles) == 1
    )
    marked_df = mark_exact_copies(docs_df)
    assert not get_text_shuffles(marked_df) and len(text_shuffles) == 2
    assert dict(marked_df.select("doc_id", "keep_id").collect()) == {
        0: 0,
        1: 0,
        2: 0,
        3: 3,
        4: 4,
    }
