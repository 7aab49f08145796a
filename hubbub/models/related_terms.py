"""Watchlist suggestions based on words that occur in contexts similar to those of existing terms.

Each word is represented by its context words, weighted by positive pointwise mutual information (PPMI).
These vectors rival learned embeddings (Levy, Goldberg and Dagan, "Improving Distributional Similarity"),
but only need co-occurrence counts, so they are deterministic and no single node has to hold the vocabulary.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    desc,
    explode,
    expr,
    get,
    isnull,
    lit,
    lower,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    size,
    sqrt,
    trim,
)

from hubbub.functions.text import words
from hubbub.operators.skew import repartition_for_explode, lookup, top_k
from hubbub.operators.watchlist import Watchlist
from hubbub.sources.scratch import Workspace


def suggest_terms(
    comments: DataFrame,
    watchlist: Watchlist,
    top: int = 10,
    window_size: int = 3,
    min_count: int = 5,
) -> DataFrame:
    """Return related words for each watchlist term as ``(topic, term, rank, word, similarity, uses, pattern)``.

    A term is any pattern segment between ``%`` wildcards, however short, and may span several words.
    ``similarity`` is the cosine similarity of the context vectors, ``uses`` is the suggested word's
    frequency, and ``pattern`` is the watchlist entry that would match it. A word must occur at least
    ``min_count`` times to be suggested or used as context. Words already in the topic's patterns are
    not suggested. Comment bodies are deduplicated before counting.
    """
    with Workspace(comments.sparkSession) as workspace:
        terms = workspace.save(_extract_terms(watchlist))
        texts = workspace.save(
            repartition_for_explode(comments.select("body").distinct()).select(
                words("body").alias("words")
            )
        )
        counts = workspace.save(_count_word_pairs(texts, window_size))
        frequent_words = counts.filter(
            isnull("context") & (col("count") >= min_count)
        ).selectExpr("word", "count AS uses")
        vocabulary, total_count = workspace.save_measured(frequent_words, F.sum("uses"))
        context_probs = vocabulary.select(
            col("word").alias("context"), (col("uses") / total_count).alias("chance")
        )

        pairs = counts.dropna().selectExpr(
            "stack(2, word, context, context, word) AS (word, context)", "count"
        )
        word_vectors = workspace.save(
            _build_context_vectors(
                lookup(pairs, vocabulary, ["word"], "left_semi"), "word", context_probs
            )
        )
        term_vectors = workspace.save(
            _build_context_vectors(
                _count_term_contexts(texts, terms, window_size), "term", context_probs
            )
        )
        similarities = (
            lookup(
                word_vectors,
                term_vectors.withColumnRenamed("weight", "term_weight"),
                ["context"],
            )
            .groupBy("term", "word")
            .agg(
                F.round(F.sum(col("weight") * col("term_weight")), 9).alias(
                    "similarity"
                )
            )
            .transform(lookup, terms.select("topic", "term"), ["term"])
        )
        existing_words = terms.select("topic", explode("parts").alias("word"))
        candidates = similarities.join(existing_words, ["topic", "word"], "left_anti")
        suggestions = top_k(
            candidates, ["topic", "term"], [desc("similarity"), "word"], top
        ).join(vocabulary, "word")
        pattern = concat(lit("% "), "word", lit(" %"))
        return workspace.keep(
            suggestions.select(
                "topic",
                "term",
                "rank",
                "word",
                "similarity",
                "uses",
                pattern.alias("pattern"),
            )
        )


def _extract_terms(watchlist: Watchlist) -> DataFrame:
    """Split patterns on unescaped ``%`` and tokenize each segment. Returns ``(topic, term, parts)``."""
    segments = regexp_extract_all("pattern", lit(r"(?s)(?:\\.|[^%\\])++"), 0)
    term = trim(regexp_replace(lower("stretch"), r"(?s)\\(.)", "$1"))
    terms = (
        watchlist.terms.withColumn("stretch", explode(segments))
        .select("topic", term.alias("term"))
        .distinct()
    )
    return terms.withColumn("parts", words("term")).filter(size("parts") > 0)


def _count_word_pairs(texts: DataFrame, window_size: int) -> DataFrame:
    """Count co-occurrences in a forward-only window. Rows with a null ``context`` hold the unigram counts."""
    next_words = array(
        lit(None),
        *(get("words", col("index") + offset) for offset in range(1, window_size + 1))
    )
    return (
        texts.select("words", posexplode_outer("words").alias("index", "word"))
        .select("word", posexplode(next_words).alias("step", "context"))
        .filter(
            col("word").isNotNull() & ((col("step") == 0) | col("context").isNotNull())
        )
        .groupBy("word", "context")
        .count()
    )


def _count_term_contexts(
    texts: DataFrame, terms: DataFrame, window_size: int
) -> DataFrame:
    """Return a ``(term, context, count)`` row for each word in the window around each full match of a term."""
    first_words = terms.select(
        "term", "parts", col("parts")[0].alias("word")
    ).distinct()
    index = col("index")
    term_length = size("parts")
    candidates = lookup(
        texts.select("words", posexplode("words").alias("index", "word")),
        first_words,
        ["word"],
    )
    context_words = [
        get("words", pos)
        for offset in range(window_size)
        for pos in (index - 1 - offset, index + term_length + offset)
    ]
    matches = candidates.filter(
        F.slice("words", index + 1, term_length) == col("parts")
    )
    return matches.select(
        "term", explode(array(*context_words)).alias("context"), lit(1).alias("count")
    ).dropna()


def _build_context_vectors(
    pairs: DataFrame, key: str, context_probs: DataFrame
) -> DataFrame:
    """Return L2-normalized PPMI vectors as ``(key, context, weight)``.

    PMI is biased toward rare pairs, so they are discounted, but not dropped.
    """
    counts = pairs.groupBy(key, "context").agg(F.sum("count").alias("count"))
    totals = counts.groupBy(key).agg(F.sum("count").alias("total"))
    discounted_pmi = expr("ln(count / total / chance) * count / (count + 1)")
    joined = lookup(lookup(counts, totals, [key]), context_probs, ["context"])
    weighted = joined.withColumn("weight", discounted_pmi).filter("weight > 0")
    norms = weighted.groupBy(key).agg(sqrt(F.sum(col("weight") ** 2)).alias("length"))
    return lookup(weighted, norms, [key]).selectExpr(
        key, "context", "weight / length AS weight"
    )
