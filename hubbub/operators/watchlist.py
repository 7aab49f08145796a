"""Match texts against all watchlist topics in a single pass."""

from collections import defaultdict
from collections.abc import Callable
from functools import cached_property

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    arrow_udf,
    col,
    collect_list,
    concat,
    explode,
    left,
    like,
    lit,
    lower,
    octet_length,
    pmod,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sha2,
    split,
    struct,
    transform,
    unhex,
)

from hubbub.functions.columns import string_array_literal
from hubbub.functions.patterns import match_any_term
from hubbub.operators.skew import lookup

MAX_INLINE_PATTERNS = 200
MAX_BROADCAST_BYTES = 4 << 20
_BYTES_PER_PATTERN = 32
_TOPICS_PER_TILE = 1000
_ANCHOR_LENGTH = 5


class Watchlist:
    """A table of ``(topic, pattern)``. A text mentions a topic if it matches any of its patterns.

    Up to ``max_inline`` patterns are inlined into the scan, avoiding a join. For longer lists, a pattern is
    only evaluated on texts that contain its *anchor*, a short literal substring. Anchors are found with a
    broadcast automaton if the list fits within ``max_broadcast_bytes``, and with a join otherwise.
    """

    def __init__(
        self,
        terms: DataFrame,
        max_inline: int = MAX_INLINE_PATTERNS,
        max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    ):
        self.terms = terms.select("topic", "pattern")
        self.max_inline = max_inline
        self.max_broadcast_bytes = max_broadcast_bytes

    def topics(self) -> DataFrame:
        """Return one row per distinct ``topic``."""
        return self.terms.select("topic").distinct()

    def for_each_topic(self, df: DataFrame, output_col: str = "topic") -> DataFrame:
        """Cross join the rows with all topics, for reports that need a row for every topic.

        Long lists are joined in hash buckets of bounded size, so no node has to hold the entire list.
        """
        if self._patterns is not None:
            return df.withColumn(
                output_col, explode(string_array_literal(self._patterns))
            )
        n_buckets = self.topics().count() // _TOPICS_PER_TILE + 1
        bucket_id = pmod(F.hash("topic"), lit(n_buckets)).alias("_tile")
        buckets = (
            self.topics().groupBy(bucket_id).agg(collect_list("topic").alias("_topics"))
        )
        joined = lookup(
            df.withColumn("_tile", explode(sequence(lit(0), lit(n_buckets - 1)))),
            buckets,
            ["_tile"],
        )
        return joined.withColumn(output_col, explode("_topics")).drop(
            "_tile", "_topics"
        )

    def mentions(self, df: DataFrame, text_col: str = "body") -> DataFrame:
        """Return each row once per ``topic`` it mentions, dropping the text column."""
        lowercased = df.withColumn("_text", lower(text_col)).drop(text_col)
        if self._patterns is None:
            return (
                self._mentions_by_join(lowercased)
                if self._scanner is None
                else self._scanner(lowercased)
            )
        match_flags = array(
            *(
                match_any_term(col("_text"), patterns)
                for patterns in self._patterns.values()
            )
        )
        hits = lowercased.select(
            "*", posexplode(match_flags.cast("array<boolean>")).alias("_index", "_hit")
        ).filter("_hit")
        return hits.withColumn(
            "topic", string_array_literal(self._patterns)[col("_index")]
        ).drop("_text", "_index", "_hit")

    @cached_property
    def _patterns(self) -> dict[str, list[str]] | None:
        """The patterns of each topic in ascending order, or None if the list is too long to inline."""
        terms = self.terms.take(self.max_inline + 1)
        if len(terms) > self.max_inline:
            return None
        patterns = defaultdict(list)
        for topic, pattern in sorted(set(terms)):
            patterns[topic].append(pattern)
        return patterns

    @cached_property
    def _scanner(self) -> Callable[[DataFrame], DataFrame] | None:
        """A shuffle-free matcher using an Aho-Corasick automaton of all anchors, or None if too large to broadcast."""
        estimated_bytes = F.sum(
            octet_length("topic") + octet_length("pattern") + _BYTES_PER_PATTERN
        )
        if self.terms.agg(estimated_bytes).first()[0] > self.max_broadcast_bytes:
            return None
        topics, patterns, anchors = zip(*self._anchored_patterns().collect())
        automaton = ahocorasick.Automaton()
        for index, anchor in enumerate(anchors):
            pattern_ids = automaton.get(anchor or " ", [])
            pattern_ids.append(index)
            automaton.add_word(anchor or " ", pattern_ids)
        automaton.make_automaton()
        broadcast_automaton = self.terms.sparkSession.sparkContext.broadcast(automaton)

        @arrow_udf("array<int>")
        def find_candidates(texts: pa.Array) -> pa.Array:
            # Patterns without an anchor are keyed on a space, so appending one makes them candidates for every text.
            anchor_hits = (
                broadcast_automaton.value.iter(f"{text} ") for text in texts.to_pylist()
            )
            return pa.array(
                [list({i for _, ids in hits for i in ids}) for hits in anchor_hits],
                pa.list_(pa.int32()),
            )

        matched_ids = F.filter(
            find_candidates("_text"),
            lambda i: like("_text", string_array_literal(patterns)[i]),
        )
        matched_topics = array_distinct(
            transform(matched_ids, lambda i: string_array_literal(topics)[i])
        )
        return lambda df: df.withColumn("topic", explode(matched_topics)).drop("_text")

    def _mentions_by_join(self, df: DataFrame) -> DataFrame:
        """Match each distinct text against only the patterns whose anchor it contains."""
        hashed = df.filter(col("_text").isNotNull()).withColumn(
            "_digest", unhex(sha2("_text", 256))
        )
        texts = hashed.select("_digest", "_text").distinct()
        patterns = self._anchored_patterns()
        lengths = [
            length
            for (length,) in patterns.select(F.length("anchor")).distinct().collect()
        ]
        # Use a lookahead to extract overlapping character n-grams for each of the few anchor lengths.
        ngrams = [
            regexp_extract_all("_text", lit(f"(?s)(?=(.{{{length}}}))"), 1)
            for length in lengths
        ]
        anchors = texts.select(
            "_digest", explode(array_distinct(concat(*ngrams))).alias("anchor")
        )
        candidates = lookup(anchors, patterns, ["anchor"])
        matched = lookup(candidates, texts, ["_digest"]).filter(
            like("_text", "pattern")
        )
        topics = matched.select("_digest", "topic").distinct()
        return lookup(hashed.drop("_text"), topics, ["_digest"]).drop("_digest")

    def _anchored_patterns(self) -> DataFrame:
        """Normalize the patterns for Spark's LIKE and add an ``anchor`` that any match must contain."""
        # Spark only accepts a backslash before a wildcard or another backslash, so escape a trailing one.
        without_redundant_escapes = regexp_replace(
            "pattern", r"(?s)(\\[%_\\])|\\(.)", "$1$2"
        )
        pattern = regexp_replace(without_redundant_escapes, r"(?s)(\\.)|(\\)", "$1$2$2")
        literals = transform(
            split("pattern", r"[%_\\]"),
            lambda part: struct(F.length(part), part.alias("run")),
        )
        anchor = left(array_max(literals)["run"], lit(_ANCHOR_LENGTH))
        return self.terms.distinct().select(
            "topic", pattern.alias("pattern"), anchor.alias("anchor")
        )
