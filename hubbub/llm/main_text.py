"""Main text extraction using maximum subsequence segmentation.

Based on Pasternack and Roth, "Extracting Article Text from the Web with Maximum Subsequence
Segmentation". Labelled pages are used to estimate the probability ``p`` that a token is in the content
region, given its class and page zone. Words score ``p`` and tags are penalized in proportion to
``1 - p``. A linear scan then finds the region with the highest total score.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from hubbub.llm.batches import Columns, rows_to_columns, map_chunks
from hubbub.llm.documents import text_or_empty
from hubbub.llm.markup import BOILERPLATE_ZONES, LINK_WORDS, WORDS, Token, tokenize

# Prior probability that a token is in the content region, used to smooth sparse training counts.
_ZONE_PRIORS = {
    "article": 0.99,
    "inset": 0.99,
    "outside": 0.05,
    "furniture": 0.01,
    "plain": 0.3,
    "margin": 0.1,
}
_TOKEN_PRIORS = {
    "plain": {
        WORDS: 0.9,
        LINK_WORDS: 0.1,
        "paragraph": 0.97,
        "heading": 0.9,
        "emphasis": 0.97,
        "item": 0.75,
    },
    "margin": {
        WORDS: 0.2,
        LINK_WORDS: 0.02,
        "paragraph": 0.8,
        "heading": 0.8,
        "emphasis": 0.7,
    },
    "inset": {WORDS: 0.001, LINK_WORDS: 0.001},
}
_PRIOR_TOKENS = 10
_TAG_PENALTY = 5.0

_TAG_CLASSES = {
    tag: tag_class
    for tag_class, tags in {
        "paragraph": "p br blockquote pre figure figcaption",
        "heading": "h1 h2 h3 h4 h5 h6",
        "emphasis": "b i u em strong code span font sub sup small mark abbr cite q img",
        "item": "li dt dd th",
        "list": "ul ol dl table tbody thead tr td",
        "link": "a",
        WORDS: WORDS,
        LINK_WORDS: LINK_WORDS,
    }.items()
    for tag in tags.split()
}


@dataclass(frozen=True)
class TokenWeights:
    """Token counts from labelled pages, mapping ``(zone, token class)`` to ``(content count, total count)``."""

    counts: Mapping[tuple[str, str], tuple[int, int]] = field(default_factory=dict)

    def scores(self) -> dict[tuple[str, str], float]:
        """Return the per-token score for each zone and class: positive for words, negative for tags."""
        scores = {}
        for zone, zone_prior in _ZONE_PRIORS.items():
            for token_class in {*_TAG_CLASSES.values(), "container"}:
                prior = _TOKEN_PRIORS.get(zone, {}).get(token_class, zone_prior)
                content_count, total_count = self.counts.get(
                    (zone, token_class), (0, 0)
                )
                prob = (content_count + prior * _PRIOR_TOKENS) / (
                    total_count + _PRIOR_TOKENS
                )
                scores[zone, token_class] = (
                    prob
                    if token_class in (WORDS, LINK_WORDS)
                    else _TAG_PENALTY * (prob - 1)
                )
        return scores


def extract_main_text(pages: DataFrame, weights: TokenWeights) -> DataFrame:
    """Map each ``(page_id, url, html)`` row to ``(page_id, url, text)`` in a single scan without a shuffle.

    The text contains the blocks of the highest-scoring region, one per line, with HTML entities decoded
    and whitespace collapsed. Ads and other boilerplate within the region are removed. Ties go to the
    first region.

    Null, empty or boilerplate-only HTML produces empty text. IDs and URLs are passed through, and
    duplicate rows are preserved. There is no limit on page size or nesting depth, and other columns are
    ignored. Empty input returns an empty DataFrame.
    """
    scores = weights.scores()

    def extract_text(page: str) -> str:
        tokens = tokenize(page)
        start, end = max_sum_subarray(
            scores[_token_feature(token)] * token.weight for token in tokens
        )
        blocks = range(tokens[start].block, tokens[end - 1].block + 1) if end else ()
        content_tokens = (
            token
            for token in tokens
            if token.block in blocks and token.zone not in BOILERPLATE_ZONES
        )
        return "\n".join(line for _, line in _iter_text_blocks(content_tokens))

    def extract_chunk(chunk: pa.RecordBatch) -> Columns:
        return {"text": [extract_text(page) for page in chunk["html"].to_pylist()]}

    columns = [
        col("page_id").cast("long"),
        col("url").cast("string"),
        text_or_empty("html").alias("html"),
    ]
    return map_chunks(
        pages.select(*columns), extract_chunk, "page_id long, url string, text string"
    )


def fit_weights(labelled_pages: DataFrame) -> TokenWeights:
    """Fit token weights from pages with ``html`` and ground-truth main ``text`` (one block per line).

    Pages whose text is null or not found in the HTML are skipped. Counts are aggregated in Spark, so
    only a few dozen rows are collected to the driver.
    """

    def count_tokens(chunk: pa.RecordBatch) -> Columns:
        content_counts = Counter()
        total_counts = Counter()
        for page, text in zip(chunk["html"].to_pylist(), chunk["text"].to_pylist()):
            tokens = tokenize(page)
            region = _find_labelled_region(tokens, text)
            for i, token in enumerate(tokens if region else ()):
                total_counts[_token_feature(token)] += token.weight
                if i in region and not (token.text and token.zone in BOILERPLATE_ZONES):
                    content_counts[_token_feature(token)] += token.weight
        return rows_to_columns(
            ["zone", "kind", "inside", "seen"],
            [(*key, content_counts[key], total_counts[key]) for key in total_counts],
        )

    pages = labelled_pages.select(
        text_or_empty("html").alias("html"), text_or_empty().alias("text")
    )
    counts = (
        map_chunks(
            pages, count_tokens, "zone string, kind string, inside long, seen long"
        )
        .groupBy("zone", "kind")
        .sum()
    )
    return TokenWeights(
        {
            (zone, kind): (content_count, total_count)
            for zone, kind, content_count, total_count in counts.collect()
        }
    )


def label_by_landmarks(pages: DataFrame, max_pages: int = 5000) -> DataFrame:
    """Build ``(html, text)`` training data from an unlabelled crawl, using content landmarks as weak labels.

    Samples approximately ``max_pages`` pages by hashing the page ID and URL.
    """

    def label_chunk(chunk: pa.RecordBatch) -> Columns:
        article_tokens = (
            (token for token in tokenize(page) if token.zone == "article")
            for page in chunk["html"].to_pylist()
        )
        return {
            "text": [
                "\n".join(line for _, line in _iter_text_blocks(tokens))
                for tokens in article_tokens
            ]
        }

    sampled_pages = pages.filter(
        pmod(xxhash64("page_id", "url"), lit(max(pages.count(), 1))) < max_pages
    )
    return map_chunks(
        sampled_pages.select(text_or_empty("html").alias("html")),
        label_chunk,
        "html string, text string",
    )


def max_sum_subarray(scores: Iterable[float]) -> tuple[int, int]:
    """Return the ``[start, end)`` bounds of the first maximum-sum subarray, or ``(0, 0)`` if no sum is positive."""
    best_span = (0, 0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for end, score in enumerate(scores, 1):
        running_sum += score
        if running_sum > best_sum:
            best_span, best_sum = (start, end), running_sum
        elif running_sum <= 0:
            start, running_sum = end, 0.0
    return best_span


def _token_feature(token: Token) -> tuple[str, str]:
    return token.zone, _TAG_CLASSES.get(token.kind, "container")


def _iter_text_blocks(tokens: Iterable[Token]) -> Iterator[tuple[int, str]]:
    """Yield ``(block, text)`` for non-empty blocks. Link-only blocks outside a paragraph are skipped as navigation."""
    for block, group in groupby(tokens, lambda token: token.block):
        block_tokens = list(group)
        kinds = {token.kind for token in block_tokens if token.weight}
        if WORDS in kinds or LINK_WORDS in kinds and block_tokens[0].kind == "p":
            yield block, " ".join("".join(token.text for token in block_tokens).split())


def _find_labelled_region(tokens: list[Token], text: str) -> range:
    """Return the token range of the blocks that best match the ground-truth text, including enclosing tags."""
    true_lines = {" ".join(line.split()) for line in text.split("\n")}
    lines = list(_iter_text_blocks(tokens))
    start_line, end_line = max_sum_subarray(
        len(line) if line in true_lines else -1 for _, line in lines
    )
    if not end_line:
        return range(0)
    blocks = range(lines[start_line][0], lines[end_line - 1][0] + 1)
    text_indices = [
        i
        for i, token in enumerate(tokens)
        if token.block in blocks and token.text.strip()
    ]
    start, end = text_indices[0], text_indices[-1] + 1
    while start and _is_wrapping_token(tokens[start - 1], tokens[text_indices[0]]):
        start -= 1
    while end < len(tokens) and _is_wrapping_token(
        tokens[end], tokens[text_indices[-1]]
    ):
        end += 1
    return range(start, end)


def _is_wrapping_token(neighbour: Token, boundary: Token) -> bool:
    """Return whether a token next to the region's first or last text token belongs to the same content."""
    in_paragraph = _token_feature(neighbour)[1] in ("paragraph", "heading", "emphasis")
    return (
        not neighbour.text.strip()
        and neighbour.zone == boundary.zone
        and (in_paragraph or boundary.zone == "article")
    )
