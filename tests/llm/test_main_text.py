"""Tests for main-text extraction on synthetic pages with various layouts and on the sample crawl."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hubbub.llm import queries
from hubbub.llm.main_text import (
    TokenWeights,
    max_sum_subarray,
    extract_main_text,
    fit_weights,
    label_by_landmarks,
)
from hubbub.llm.markup import LINK_WORDS, WORDS
from tests.builders import make_df
from tests.comparison import collect_sorted
from tests.llm.corpus import text, with_conflicting_columns

PAGE_SCHEMA = "page_id long, url string, html string"
LINES = [text(1, 40), "Short.", text(2, 55), "End."]
ARTICLE_HTML = "".join(f"<p>{line}</p>\n" for line in LINES)
MENU_HTML = (
    "<ul>"
    + "".join(f'<li><a href="/{i}">{text(i, 2)}</a></li>' for i in range(6))
    + "</ul>"
)
COMMENTS_HTML = "".join(
    f"<div><a href=/u>reader</a><p>{text(seed, 70)}</p></div>" for seed in (7, 8, 9)
)


def make_article_with_inset(inset: str) -> str:
    return ARTICLE_HTML.replace("<p>End.", f"{inset}<p>End.")


LAYOUTS = {
    "landmarks": f"<header>Site</header><nav>{MENU_HTML}</nav><article>{ARTICLE_HTML}</article><footer>{text(3, 30)}</footer>",
    "classes": f'<div id=top-menu>{MENU_HTML}</div><div class="post-body">{ARTICLE_HTML}</div><div id="comments">{COMMENTS_HTML}</div>',
    "no hints": f"<div>{MENU_HTML}</div><div>{ARTICLE_HTML}</div><div>{MENU_HTML}</div><div>{text(3, 8)}</div>",
    "comments, no hints": f"<div>{text(3, 20)}</div><div>{MENU_HTML}</div><div>{ARTICLE_HTML}</div><div>{COMMENTS_HTML}</div>",
    "links inside": f"<article>{make_article_with_inset(MENU_HTML)}</article>",
    "table": f"<table><tr><td>{MENU_HTML}<td>{'<br><br>'.join(LINES)}<td>{MENU_HTML}</table>",
    "advert inside": f"<main>{make_article_with_inset(f'<div class=ad-slot><p>{text(4, 30)}</p></div>')}</main>",
    "form inside, no landmark": f"{MENU_HTML}<div>{make_article_with_inset('<form><label>Mail</label><input></form>')}</div>{MENU_HTML}",
    "comments inside": f"<article>{ARTICLE_HTML}<section class=comments><article>{COMMENTS_HTML}</article></section></article>",
    "teasers": f"<aside><article><p>{text(5, 200)}</p></article></aside><div class='has-sidebar'>{ARTICLE_HTML}</div>",
    "wrapped in a form": f"<form><div class=sidebar-layout>{MENU_HTML}<main>{ARTICLE_HTML}</main></div></form>",
    "hidden": f"<div hidden>{text(6, 300)}</div><script>'</p>{text(6, 300)}'</script><!-- <p>x</p> -->{ARTICLE_HTML}",
    "unclosed": f"<NAV>{MENU_HTML}</NAV><DIV title='a > b'>{ARTICLE_HTML.replace('</p>', '')}",
}


@pytest.fixture(scope="module")
def weights(spark, data_root) -> TokenWeights:
    return fit_weights(
        label_by_landmarks(
            queries.read_corpus_table(spark, data_root / "sf0.01", "pages"), 100
        )
    )


def extract_texts(spark, pages: list[str | None], weights: TokenWeights) -> list[str]:
    pages_df = make_df(
        spark,
        PAGE_SCHEMA,
        [(page_id, None, page) for page_id, page in enumerate(pages)],
    ).coalesce(2)
    return [
        main_text
        for *_, main_text in collect_sorted(extract_main_text(pages_df, weights))
    ]


@given(st.lists(st.integers(-4, 4), max_size=12))
@settings(deadline=None, database=None)
def test_max_sum_subarray_matches_brute_force(scores):
    start, end = max_sum_subarray(scores)
    assert sum(scores[start:end]) == max(
        sum(scores[i:j]) for j in range(len(scores) + 1) for i in range(j + 1)
    )


def test_words_score_positive_and_tags_negative(weights):
    assert weights.counts
    assert all(
        (score > 0) == (kind in (WORDS, LINK_WORDS))
        for (_, kind), score in weights.scores().items()
    )


def test_generalises_to_unseen_layouts(spark, weights):
    actual = dict(zip(LAYOUTS, extract_texts(spark, list(LAYOUTS.values()), weights)))
    assert actual == dict.fromkeys(LAYOUTS, "\n".join(LINES))


def test_normalises_html_entities_whitespace_and_inline_markup(spark, weights):
    page = "<article><h1> A\n&amp;amp; B</h1><p>un<b>bro</b>ken <a href=x>link</a>,\t1 < 2&#33; &lt;p&gt;</article>"
    assert extract_texts(spark, [page], weights) == [
        "A &amp; B\nunbroken link, 1 < 2! <p>"
    ]


def test_excludes_other_articles_around_main_article(spark, weights):
    other_articles = "".join(
        f"<article><h3>More</h3><p>{text(seed, 60)}</p></article>" for seed in (7, 8, 9)
    )
    pages = [
        f"<main><article><h1>Title</h1>{ARTICLE_HTML}</article><section>{other_articles}</section></main>",
        f"<main><h1>Title</h1>{ARTICLE_HTML}</main><div>{other_articles}</div>",
        f"<div>{other_articles}</div><div><h1>Title</h1>{ARTICLE_HTML}</div>",
        f"<article><header><h1>Title</h1></header><div>{ARTICLE_HTML}</div><section>{other_articles}</section></article>",
        f"<main><h1>Title</h1><article>{ARTICLE_HTML}</article></main>",
        f"<article><h1>Title</h1><article>{ARTICLE_HTML}</article></article>",
    ]
    assert extract_texts(spark, pages, weights) == ["\n".join(["Title", *LINES])] * len(
        pages
    )


def test_keeps_long_article_of_short_sections_after_introduction(spark, weights):
    sections = [text(seed, 20) for seed in range(10)]
    body = "".join(f"<section><p>{section}</p></section>" for section in sections)
    (actual,) = extract_texts(
        spark,
        [f"<main><h1>Title</h1><p>{text(11, 40)}</p><article>{body}</article></main>"],
        weights,
    )
    assert actual.endswith("\n".join(sections))


def test_keeps_heading_regardless_of_anchor_id(spark, weights):
    page = f"<article>{make_article_with_inset('<h2 id=related-work>Related work</h2>')}</article>"
    assert extract_texts(spark, [page], weights) == [
        "\n".join([*LINES[:-1], "Related work", LINES[-1]])
    ]


def test_icons_and_controls_do_not_split_paragraph(spark, weights):
    insets = [
        "<svg><g><path d=z /><text>icon</text></g></svg>",
        "<svg/>",
        "<button>Copy</button>",
    ]
    insets += [
        "<picture><source srcset=a><img src=b></picture>",
        "<label><input type=checkbox>Note</label>",
    ]
    pages = [
        f"<article><p>Press the {inset} key twice.</p></article>" for inset in insets
    ]
    assert extract_texts(spark, pages, weights) == ["Press the key twice."] * len(pages)


def test_fitted_weights_handle_layout_misclassified_by_priors(spark):
    def make_poem_page(seed: int) -> tuple[str, str]:
        verses = [text(10 * seed + i, 3) for i in range(8)]
        return MENU_HTML + "".join(
            f"<div>{verse}</div>" for verse in verses
        ) + MENU_HTML, "\n".join(verses)

    page, expected = make_poem_page(99)
    fitted_weights = fit_weights(
        make_df(
            spark,
            "html string, text string",
            [*map(make_poem_page, range(1, 30)), (None, None)],
        )
    )
    assert (
        extract_texts(spark, [page], TokenWeights())
        != [expected]
        == extract_texts(spark, [page], fitted_weights)
    )


def test_handles_edge_case_pages(spark, weights):
    long_text = text(1, 200_000)
    tied_page = f"<div>one two</div>{MENU_HTML}<div>three four</div>"
    cases = {
        None: "",
        "": "",
        f"<nav>{MENU_HTML}</nav>": "",
        "<div>" * 50_000 + long_text: long_text,
        tied_page: "one two",
    }
    cases |= {
        "<a b='" * 50_000: "",
        "bare words": "bare words",
        f"&#{'9' * 5000};": f"&#{'9' * 5000};",
    }
    assert extract_texts(spark, list(cases), weights) == list(cases.values())
    duplicates_df = with_conflicting_columns(
        make_df(
            spark,
            f"{PAGE_SCHEMA}, text string",
            [(None, None, "<p>same</p>", "other")] * 2,
        )
    )
    assert (
        collect_sorted(
            extract_main_text(
                duplicates_df, fit_weights(label_by_landmarks(duplicates_df))
            )
        )
        == [(None, None, "same")] * 2
    )
    assert extract_main_text(
        duplicates_df.limit(0), fit_weights(label_by_landmarks(duplicates_df.limit(0)))
    ).isEmpty()


def test_report_extracts_article_from_every_sample_page(spark, data_root):
    expected = []
    for page_id, url, page in collect_sorted(
        queries.read_corpus_table(spark, data_root / "sf0.01", "pages")
    ):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        article_text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((page_id, url, article_text, len(article_text)))
    assert collect_sorted(queries.page_texts(spark, data_root / "sf0.01")) == expected
