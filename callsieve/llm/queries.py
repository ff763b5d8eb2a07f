"""Ready-made corpus queries, each a function of (spark, data_dir) over ``<data_dir>/documents.parquet``.

They apply one operator to the whole table and report digests in place of texts and ids.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsieve.llm.bpe import encode_texts
from callsieve.llm.exact_dedup import mark_exact_copies
from callsieve.llm.frames import limit_arrow_batch_size, sanitize_text
from callsieve.llm.jaccard_join import jaccard_components
from callsieve.llm.language import LanguageModel
from callsieve.llm.lexical_search import search_documents
from callsieve.llm.line_dedup import drop_repeated_lines
from callsieve.llm.near_dedup import near_copy_groups
from callsieve.llm.packing import pack_documents
from callsieve.llm.quality import judge_quality
from callsieve.llm.sharding import assign_shards, with_shard
from callsieve.llm.substring_dedup import drop_repeated_passages
from callsieve.llm.token_files import read_token_files, write_token_files
from callsieve.llm.tokenizer import resolve_vocabulary_path
from callsieve.sources.scratch import scratch_path

TOKENIZER_FILE = "byte_bpe_50k.json"
MULTILINGUAL_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
NUM_SHARDS = 40

# Per-document storage overhead in a shard, in addition to the text.
_RECORD_HEADER_BYTES = 16


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table of texts, limiting the session's Arrow batch size first."""
    limit_arrow_batch_size(spark)
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, read them back, and return each document's position and checksum."""
    path = scratch_path(spark)
    write_token_files(
        read_documents(spark, data_dir), path, resolve_vocabulary_path(TOKENIZER_FILE)
    )
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, at 85% similarity of five-word shingles."""
    return near_copy_groups(read_documents(spark, data_dir), min_percent=85)


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines found in three or more documents, keeping them only in the newest, and summarize the result."""
    deduplicated = drop_repeated_lines(read_documents(spark, data_dir), keep="largest")
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_documents(spark, data_dir)
    held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)
    )
    predictions = LanguageModel.fit(docs.filter(~held_out)).identify(
        docs.select("doc_id", "text")
    )
    mixture = F.array_join("languages", "+").alias("mixture")
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", mixture
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences of 256, 512 or 1024 tokens and return the position of each chunk."""
    chunks = pack_documents(
        read_documents(spark, data_dir), resolve_vocabulary_path(TOKENIZER_FILE)
    )
    position_cols = "sequence_id", "offset", "context", "step_id"
    return chunks.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        *position_cols,
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, marking the newest document in each group as kept."""
    marked = mark_exact_copies(
        read_documents(spark, data_dir).select("doc_id", "text"), keep="largest"
    )
    digest = F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256")
    return marked.select("doc_id", "keep_id", "group_size", "kept", digest)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it and its host pass the quality rules."""
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    result_cols = (
        "base_failed",
        "kept",
        "failed",
        "host",
        "host_failure_rate",
        "host_blocked",
    )
    return judge_quality(read_documents(spark, data_dir)).select(
        "doc_id", *metric_cols, *result_cols
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words found in an earlier document, and return the text with removal counts."""
    deduplicated = drop_repeated_passages(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    n_removed = F.size("removed").cast("long")
    return deduplicated.select(
        "doc_id",
        (n_removed > 0).alias("has_repeats"),
        n_removed.alias("n_removed_passages"),
        "n_removed_words",
        "text",
    )


def shard_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot across 40 shards, and its shard if one more were added."""
    size = F.octet_length(sanitize_text()).cast("long") + _RECORD_HEADER_BYTES
    summary_cols = size.alias("size"), F.crc32(sanitize_text()).alias("text_crc32")
    records = read_documents(spark, data_dir).select("doc_id", *summary_cols)
    sharded = with_shard(
        assign_shards(records, NUM_SHARDS), NUM_SHARDS + 1, name="grown_shard"
    )
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("key").alias("law"),
        "shard",
        "slot",
        "grown_shard",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's multilingual BPE token IDs and of the decoded text."""
    encoded = encode_texts(
        read_documents(spark, data_dir),
        resolve_vocabulary_path(MULTILINGUAL_RANKS_FILE),
        decode_again=True,
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component from an exact join at 85% Jaccard similarity of word 4-grams."""
    return jaccard_components(
        read_documents(spark, data_dir), min_percent=85, ngram_words=4
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 documents by BM25 score for each item in ``<data_dir>/benchmark.parquet``."""
    return search_documents(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
