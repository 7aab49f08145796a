"""Report queries that run each operator with its production settings on a full table in a data directory.

Long outputs are replaced with digests, so that two runs are cheap to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    array_size,
    arrays_overlap,
    col,
    concat,
    concat_ws,
    count,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
    when,
)

from hubbub.llm import chat
from hubbub.llm.decontamination import flag_contaminated
from hubbub.llm.documents import DOC_KEY, join_on_doc_key
from hubbub.llm.jaccard_join import cluster_near_duplicates
from hubbub.llm.language_model import score_documents
from hubbub.llm.licenses import distinct_labels, scan_licenses
from hubbub.llm.main_text import extract_main_text, fit_weights, label_by_landmarks
from hubbub.llm.packing import pack_documents
from hubbub.llm.quality import evaluate_quality
from hubbub.llm.sanitisation import IDENTIFIER_KINDS, find_personal_data
from hubbub.llm.substring_dedup import remove_repeated_passages
from hubbub.llm.unigram import compute_unigram_scores


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from a data directory."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{table_name}.parquet")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's license labels, and the match count and positions of the three base phrases."""
    base_detections = F.filter("detections", lambda detection: detection["base"])
    return scan_licenses(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(base_detections).cast("long").alias("n_base"),
        array_min(base_detections["start"]).alias("first_word"),
        array_max(base_detections["start"]).alias("last_word"),
        array_join(distinct_labels(base_detections), ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using weights trained on pages whose markup identifies the article."""
    pages = read_corpus_table(spark, data_dir, "pages")
    texts = extract_main_text(pages, fit_weights(label_by_landmarks(pages)))
    return texts.withColumn("n_chars", length("text").cast("long"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document piece's position in the 2,048-token sequences, with a checksum of its token ids."""
    return pack_documents(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed per document by 35-word substring deduplication, and hash the remaining text."""
    text_digest = sha2("text", 256).alias("kept_sha256")
    return remove_repeated_passages(read_corpus_table(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", text_digest
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's log probability under the attention and unigram models, holding out one in seven."""
    docs = read_corpus_table(spark, data_dir)
    is_held_out = crc32(col("doc_id").cast("string")) % 7 == 2
    unigram_scores = compute_unigram_scores(docs, is_held_out)
    attention_scores = (
        score_documents(docs, is_held_out)
        .select(*DOC_KEY, "score", "n_subwords", "perplexity")
        .dropDuplicates(list(DOC_KEY))
    )
    return join_on_doc_key(unigram_scores, attention_scores).drop("text_key")


def quality_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's metrics and whether it is kept. ``base_failed`` flags short or repetitive texts."""
    base_failed = arrays_overlap(
        "failed_rules", lit(["too_short", "repetitive"])
    ).alias("base_failed")
    return evaluate_quality(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        base_failed,
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
        *("host", "host_failure_rate", "host_rejected"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's identifier counts by kind, a digest of their spans, and all spans to be redacted."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_personal_data(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in IDENTIFIER_KINDS
        ),
        sha2(format_spans(filter_spans(*IDENTIFIER_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contamination flag, number of matched benchmark items and longest overlap in words."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return flag_contaminated(read_corpus_table(spark, data_dir), benchmark).drop(
        "overlaps"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate cluster and its number of similar documents."""
    return cluster_near_duplicates(read_corpus_table(spark, data_dir)).drop("text_key")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Summarize each conversation's turns and trainable text, as parsed back from the formatted examples."""
    examples = chat.expand_replies(turns, keep_unanswered=True)
    parsed = examples.select(
        "conv_id",
        col("n_turns").alias("place"),
        when(col("is_last"), chat.parse_turns(col("text"))).alias("turns"),
        chat.trainable_text(col("text"), col("loss_start"), col("loss_end")).alias(
            "loss"
        ),
        length("text").alias("chars"),
    )
    lines = transform(
        "turns", lambda turn: concat(turn.role, lit("\n"), turn.text, lit("\n"))
    )
    return parsed.groupBy("conv_id").agg(
        F.max(array_size("turns")).cast("long").alias("n_turns"),
        F.max(sha2(array_join(lines, ""), 256)).alias("turns_sha256"),
        F.sum(length("loss")).alias("loss_chars"),
        sha2(chat.concat_ordered("place", col("loss")), 256).alias("loss_sha256"),
        F.sum("chars").alias("formatted_chars"),
        count("*").alias("n_examples"),
    )
