"""Pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but
the last preserve their input columns, including extra ones. Empty input produces empty output. See the
operators' docstrings for how nulls, duplicate rows and very long texts are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from hubbub.llm.decontamination import drop_contaminated
from hubbub.llm.jaccard_join import drop_near_duplicates
from hubbub.llm.packing import pack_documents
from hubbub.llm.quality import drop_low_quality
from hubbub.llm.queries import read_corpus_table
from hubbub.llm.sanitisation import sanitise
from hubbub.sources.scratch import Workspace


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule (including null and empty texts) or come from a rejected source."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest id in each group. Texts with no words are kept."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap a benchmark item in ``sf_dir``. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact PII and the words that disclose it, then recompute ``n_chars``. Null texts stay null."""
    return sanitise(docs).withColumn("n_chars", length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack into one row per chunk, with token ids and a checksum. Null texts yield only the end token."""
    return pack_documents(docs).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("ngram_jaccard_join", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("pii", remove_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output in the shared folder."""
    docs = read_corpus_table(spark, sf_dir)
    *cleaning_stages, (_, last_stage) = STAGES
    with Workspace(spark) as workspace:
        for _, stage in cleaning_stages:
            previous_docs, docs = docs, workspace.save(stage(spark, docs, sf_dir))
            workspace.release(previous_docs)
        return workspace.keep(last_stage(spark, docs, sf_dir))
