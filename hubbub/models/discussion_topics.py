"""Topic discovery using spherical k-means on the TF-IDF vectors of threads.

All words and threads are used, without sampling. Feature hashing bounds the model size without
limiting the vocabulary, and k-means runs full passes over the data until the centroids converge.
"""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    avg,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    desc,
    flatten,
    floor,
    lit,
    log2,
    lower,
    nullif,
    pmod,
    sort_array,
    struct,
    when,
)

from hubbub.functions.text import DELETED_BODIES
from hubbub.functions.times import VALID_TIME_RANGE, week_key
from hubbub.models.outputs import UNLIMITED_ITERATIONS, save_and_reload
from hubbub.operators.skew import lookup, estimate_num_partitions, top_k
from hubbub.operators.vocabulary import count_word_uses
from hubbub.session import SHUFFLE_PARTITIONS, settings, get_shuffle_partitions
from hubbub.sources.scratch import Workspace
from hubbub.sources.versions import write_report

_WORDS_PER_LABEL = 8
_NUM_FEATURES = 1 << 16

# A (thread, word) row takes a few bytes on disk or in a shuffle, but about 100 in memory when grouped or sorted.
_SMALL_PARTITION_CONF = {
    "spark.sql.files.maxPartitionBytes": "8m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
}


def discover_topics(
    comments: DataFrame,
    submissions: DataFrame,
    output_dir: str,
    topics: int = 12,
    max_thread_share: float = 0.2,
    seed: int = 0,
) -> DataFrame:
    """Cluster whole threads into topics and aggregate them by subreddit and the week each thread started.

    Returns ``(topic, label, subreddit, period, threads, comments, strength)``. Each thread is assigned
    one topic, and ``strength`` is the mean fraction of a thread's words that are characteristic of it.
    Threads with no informative words have a null topic. Writes ``model``, ``topics`` and the result as ``chart``.

    No stop word list is needed: words that occur in more than ``max_thread_share`` of threads are dropped.
    """
    spark = comments.sparkSession
    texts = _collect_thread_texts(comments, submissions)
    num_partitions = get_shuffle_partitions(spark)
    partition_conf = _SMALL_PARTITION_CONF | {
        SHUFFLE_PARTITIONS: str(max(num_partitions, estimate_num_partitions(texts)))
    }
    with Workspace(spark) as workspace:
        with settings(spark, partition_conf):
            threads, num_threads = workspace.save_measured(
                _summarize_threads(texts), count("*")
            )
            all_word_counts = workspace.save(count_word_uses(texts, "thread"))
            stop_words = (
                all_word_counts.groupBy("word")
                .count()
                .filter(col("count") > max(num_threads * max_thread_share, 1))
            )
            word_counts = lookup(
                all_word_counts, workspace.save(stop_words), ["word"], "left_anti"
            )
            documents = workspace.save(
                _build_bags_of_words(word_counts, num_partitions)
            )
        if documents.isEmpty():
            assignments = spark.createDataFrame([], "thread string, topic int")
        else:
            assignments = workspace.save(
                _fit_topic_model(documents, topics, seed, output_dir)
            )
        with settings(spark, partition_conf):
            assigned_words = lookup(word_counts, assignments, ["thread"])
            word_scores = workspace.save(_score_topic_words(assigned_words))
            labels = write_report(
                _build_topic_labels(word_scores), f"{output_dir}/topics"
            )
            return write_report(
                _aggregate_weekly_topics(threads, assigned_words, word_scores, labels),
                f"{output_dir}/chart",
            )


def _aggregate_weekly_topics(
    threads: DataFrame,
    assigned_words: DataFrame,
    word_scores: DataFrame,
    labels: DataFrame,
) -> DataFrame:
    strengths = (
        lookup(assigned_words, word_scores, ["topic", "word"], "left")
        .groupBy("thread", "topic")
        .agg((count("excess") / count("*")).alias("strength"))
    )
    totals = [count("*").alias("threads"), F.sum("comments").alias("comments")]
    return (
        threads.join(strengths, "thread", "left")
        .groupBy("topic", "subreddit", "period")
        .agg(*totals, F.round(avg("strength"), 6).alias("strength"))
        .join(labels, "topic", "left")
        .select(
            "topic", "label", "subreddit", "period", "threads", "comments", "strength"
        )
    )


def _collect_thread_texts(comments: DataFrame, submissions: DataFrame) -> DataFrame:
    """Union comment and submission texts, keyed by thread. Submission rows have an empty ``id``."""
    comment_texts = comments.select(
        col("link_id").alias("thread"),
        "id",
        "subreddit",
        "created_utc",
        when(~col("body").isin(*DELETED_BODIES), col("body")).alias("body"),
    )
    selftext = when(~col("selftext").isin(*DELETED_BODIES), col("selftext"))
    submission_texts = submissions.select(
        "name", lit(""), "subreddit", "created_utc", concat_ws(" ", "title", selftext)
    )
    return comment_texts.union(submission_texts).filter(col("thread").isNotNull())


def _summarize_threads(texts: DataFrame) -> DataFrame:
    start_time = F.min(
        when(VALID_TIME_RANGE.contains("created_utc"), col("created_utc"))
    )
    return texts.groupBy("thread").agg(
        F.min(lower("subreddit")).alias("subreddit"),
        week_key(start_time).alias("period"),
        count_distinct(nullif("id", lit(""))).alias("comments"),
    )


def _build_bags_of_words(word_counts: DataFrame, num_partitions: int) -> DataFrame:
    """Build a bag of word hashes per thread. One hash per feature and log-scaled counts bound its size."""
    hashed_words = word_counts.withColumn("code", F.hash("word"))
    features = hashed_words.groupBy(
        "thread", pmod(F.hash("code"), lit(_NUM_FEATURES))
    ).agg(
        array_repeat(F.min("code"), (floor(log2(F.sum("uses"))) + 1).cast("int")).alias(
            "codes"
        )
    )
    repartitioned = features.repartition(
        get_shuffle_partitions(word_counts.sparkSession), "thread"
    )
    bags = repartitioned.groupBy("thread").agg(
        flatten(collect_list("codes")).alias("codes")
    )
    # Seeded centroid initialization is only reproducible with deterministic partitioning and row order.
    return bags.repartition(num_partitions, "thread").sortWithinPartitions("thread")


def _fit_topic_model(
    documents: DataFrame, topics: int, seed: int, output_dir: str
) -> DataFrame:
    """Fit and save the model. Returns ``(thread, topic)``."""
    stages = [
        HashingTF(inputCol="codes", outputCol="counts", numFeatures=_NUM_FEATURES),
        IDF(inputCol="counts", outputCol="features"),
        KMeans(
            k=topics,
            distanceMeasure="cosine",
            maxIter=UNLIMITED_ITERATIONS,
            predictionCol="topic",
            seed=seed,
        ),
    ]
    # Add an empty document so no feature gets an IDF of zero: cosine distance is undefined for zero vectors.
    padded = documents.union(documents.sparkSession.sql("SELECT '', array()"))
    tfidf_model = Pipeline(stages=stages[:-1]).fit(padded)
    model = Pipeline(stages=[*tfidf_model.stages, stages[-1]]).fit(documents)
    return (
        save_and_reload(documents.sparkSession, model, output_dir)
        .transform(documents)
        .select("thread", "topic")
    )


def _score_topic_words(assigned_words: DataFrame) -> DataFrame:
    """Return ``(topic, word, excess)`` where ``excess``, the observed minus expected thread count, is non-negative."""
    counts = assigned_words.groupBy("topic", "word").count()
    topic_totals = dict(counts.groupBy("topic").sum("count").collect())
    topic_shares = lit(
        [
            topic_totals.get(topic, 0) / sum(topic_totals.values())
            for topic in range(max(topic_totals, default=-1) + 1)
        ]
    )
    doc_freqs = counts.groupBy("word").agg(F.sum("count").alias("overall"))
    excess = (
        col("count") - col("overall") * topic_shares.cast("array<double>")[col("topic")]
    )
    return (
        counts.join(doc_freqs, "word")
        .select("topic", "word", excess.alias("excess"))
        .filter("excess >= 0")
    )


def _build_topic_labels(word_scores: DataFrame) -> DataFrame:
    top_words = top_k(
        word_scores, ["topic"], [desc("excess"), "word"], _WORDS_PER_LABEL
    )
    sorted_words = sort_array(collect_list(struct("rank", "word")))["word"]
    return top_words.groupBy("topic").agg(array_join(sorted_words, " ").alias("label"))
