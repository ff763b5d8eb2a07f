"""Pipeline that turns raw documents into packed training sequences.

Each stage is a function of (spark, docs, sf_dir) and processes the full output of the previous stage.
All but the last return the columns of ``documents``. Each stage's output is written as Parquet to shared
storage and read back, so losing an executor only reruns tasks of the current stage.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsieve.llm.exact_dedup import drop_exact_copies
from callsieve.llm.frames import limit_arrow_batch_size, sanitize_text
from callsieve.llm.language import LanguageModel
from callsieve.llm.near_dedup import drop_near_copies
from callsieve.llm.packing import pack_documents
from callsieve.llm.queries import TOKENIZER_FILE, read_documents
from callsieve.llm.substring_dedup import drop_repeated_passages
from callsieve.llm.tokenizer import resolve_vocabulary_path
from callsieve.sources.folders import HadoopFolder
from callsieve.sources.scratch import scratch_path, scratch_scope

_log = logging.getLogger(__name__)


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language identifier on the labelled documents, and drop texts that match none of its languages.

    Null texts and texts without letters are dropped. A document does not need its own label to be kept. If
    no document is labelled, no model can be fitted: a warning is logged and every text with a letter is kept.
    Texts are never truncated, duplicate rows get the same result, extra columns pass through, and empty
    input yields empty output.
    """
    limit_arrow_batch_size(spark)
    model = LanguageModel.fit(docs)
    if model.languages:
        return model.keep_identified(docs)
    _log.warning(
        "no document has both a language label and a letter, so no language is filtered"
    )
    return docs.filter(sanitize_text().rlike(r"\p{L}"))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the smallest id.

    Null and empty texts compare equal, and duplicate rows collapse to one. Texts are never truncated,
    extra columns pass through, and empty input yields empty output.
    """
    return drop_exact_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the smallest id in each cluster linked at 80% similarity.

    Rows with no words or no id are kept, and rows that share an id are kept or dropped together. Texts
    are never truncated, extra columns pass through, and empty input yields empty output.
    """
    limit_arrow_batch_size(spark)
    return drop_near_copies(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that also occur in a document with a smaller id, and update ``n_chars``.

    Documents left empty by the removal are dropped. Documents without such a passage are unchanged,
    including null and empty texts, rows without an id and duplicate rows. Texts are never truncated,
    extra columns pass through, and empty input yields empty output.
    """
    limit_arrow_batch_size(spark)
    cleaned = drop_repeated_passages(
        docs.select("doc_id", "text", F.struct("*").alias("original"))
    )
    row = F.col("original").withField("text", F.col("text"))
    is_modified = F.col("n_removed_words") > 0
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars",
            F.when(is_modified, F.length("text")).otherwise(F.col("original.n_chars")),
        )
    return (
        cleaned.filter(~is_modified | (F.col("text") != ""))
        .select(row.alias("row"))
        .select("row.*")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning one row per chunk of a packed sequence with its token ids.

    A null or empty text yields only the end-of-text token, a text longer than a sequence is split into chunks,
    and duplicate rows are each packed. Extra columns are dropped, and empty input yields empty output.
    """
    limit_arrow_batch_size(spark)
    return pack_documents(docs, resolve_vocabulary_path(TOKENIZER_FILE))


STAGES = [
    ("language_id", identify_language),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("substring_dedup", remove_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``<sf_dir>/documents.parquet`` and return the last one's result.

    When a stage is done, its working tables and the result of the stage before are removed.
    """
    docs = read_documents(spark, sf_dir)
    previous_output = None
    for _, stage in STAGES:
        output = HadoopFolder(spark, scratch_path(spark))
        with scratch_scope(spark):
            result = stage(spark, docs, sf_dir)
            result.write.parquet(output.path)
        if previous_output:
            previous_output.remove()
        docs = spark.read.schema(result.schema).parquet(output.path)
        previous_output = output
    return docs
