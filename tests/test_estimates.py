"""Compare estimates with exact counts, on the sample data and on data large enough to saturate the sketches."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from hubbub.operators import estimates
from hubbub.plans import communities, discussions, topics
from hubbub.plans.data_folder import DataFolder
from hubbub.plans.shared_sql import (
    COMMUNITIES,
    DEDUPLICATED_COMMENTS,
    WORDS,
    mentions,
    seconds_between_sql,
)
from tests.awkward_data import write_edge_case_tables
from tests.comparison import connect, collect_sorted

NORMALIZED_COMMENTS_SQL = "(SELECT lower(author) AS author, lower(subreddit) AS subreddit, created_utc, body FROM community_comments)"


@pytest.fixture(scope="module", params=["sample", "crowded"])
def folder(request, spark, data_root, tmp_path_factory) -> str:
    """Return the path to the sample data, or to edge-case data plus 150,000 comments by 90,000 authors over two months."""
    if request.param == "sample":
        return str(data_root / "sf0.01")
    folder = tmp_path_factory.mktemp("crowded")
    write_edge_case_tables(folder)
    word_sql = "'w' || floor(exp(pmod(hash(id, {}), 10000) / 1000))"
    timestamp = expr("TIMESTAMP_NTZ '2017-05-01' + INTERVAL 35 SECOND * id")
    synthetic_comments = spark.range(150_000).select(
        expr("'m' || id").alias("id"),
        expr("'crowd' || id % 2").alias("subreddit"),
        expr("'t1_m' || floor(id / 2)").alias("parent_id"),
        lit("t3_m").alias("link_id"),
        expr("'a' || id % 90001").alias("author"),
        *(timestamp.alias(name) for name in ("created", "created_utc")),
        *(lit("").alias(name) for name in ("author_flair_text", "author_flair_css")),
        lit(False).alias("edited"),
        expr(
            f"concat_ws(' ', {word_sql.format(1)}, {word_sql.format(2)}, if(id % 3 = 0, 'quenlo', 'glim_9'))"
        ).alias("body"),
    )
    synthetic_comments.write.mode("append").parquet(
        str(folder / "community_comments.parquet")
    )
    return str(folder)


def test_rolling_author_estimates_are_within_tolerance_and_zero_only_without_authors(
    spark, folder
):
    exact = connect(folder).sql(f"""
        SELECT grid.subreddit, day, count(DISTINCT nullif(author, 'none'))
        FROM (SELECT subreddit, DATE '2017-01-01' + unnest(range(365))::INT AS day FROM {COMMUNITIES}) grid
        LEFT JOIN {NORMALIZED_COMMENTS_SQL} known ON known.subreddit = grid.subreddit AND day - created_utc::DATE BETWEEN 0 AND 27
        GROUP BY ALL ORDER BY ALL
    """).fetchall()
    estimated = collect_sorted(communities.approx_rolling_authors(spark, folder))
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    actual, expected = (
        np.array([row[2] for row in rows]) for rows in (estimated, exact)
    )
    assert (abs(actual - expected) <= np.maximum(0.05 * expected, 1)).all()
    assert ((actual == 0) == (expected == 0)).all()


def test_daily_sketches_estimate_distinct_authors_over_date_range(spark, folder):
    sketches = estimates.build_daily_author_sketches(DataFolder(spark, folder).comments)
    exact = connect(folder).sql(f"""
        SELECT subreddit, count(DISTINCT author) FROM {NORMALIZED_COMMENTS_SQL}
        WHERE author <> 'none' AND created_utc::DATE BETWEEN '2017-02-03' AND '2017-06-20' GROUP BY ALL
    """).fetchall()
    estimated = estimates.estimate_distinct_authors(
        sketches, date(2017, 2, 3), date(2017, 6, 20)
    )
    assert dict(collect_sorted(estimated)) == pytest.approx(dict(exact), rel=0.05)


def test_topic_audience_overlap_is_within_tolerance(spark, folder):
    topic_authors = connect(folder).sql(f"""
        SELECT topic, list(author) FROM {NORMALIZED_COMMENTS_SQL} JOIN watch_terms ON {mentions("body")}
        WHERE author <> 'none' GROUP BY ALL
    """).fetchall()
    audiences = {topic: set(authors) for topic, authors in topic_authors}
    estimated = collect_sorted(topics.approx_topic_audience_overlap(spark, folder))
    assert [row[:2] for row in estimated] == sorted(
        (a, b) for a in audiences for b in audiences if a < b
    )
    for a, b, approx_union, approx_intersection in estimated:
        union = len(audiences[a] | audiences[b])
        intersection = len(audiences[a] & audiences[b])
        assert 0 <= approx_intersection <= approx_union
        assert (approx_union, approx_intersection) == pytest.approx(
            (union, intersection), abs=max(0.05 * union, 2)
        )


def test_reply_delay_percentiles_are_observed_values_within_rank_tolerance(
    spark, folder
):
    delays = connect(folder).sql(f"""
        SELECT reply.subreddit, list({seconds_between_sql("parent.created_utc", "reply.created_utc")})
        FROM {DEDUPLICATED_COMMENTS} reply JOIN {DEDUPLICATED_COMMENTS} parent ON reply.parent_id = 't1_' || parent.id
        WHERE reply.id <> parent.id AND reply.created_utc >= parent.created_utc GROUP BY ALL ORDER BY 1
    """).fetchall()
    estimated = collect_sorted(discussions.approx_reply_delay(spark, folder))
    assert [row[:2] for row in estimated] == [
        (name, len(values)) for name, values in delays
    ]
    for (_, _, *percentiles), (_, values) in zip(estimated, delays):
        for quantile, value in zip((0.5, 0.9, 0.99), percentiles):
            assert value in values
            assert (
                np.less(values, value).mean() - 0.005
                <= quantile
                <= np.less_equal(values, value).mean() + 0.005
            )


def test_all_frequent_phrases_are_reported_with_bounded_count_error(spark, folder):
    exact = connect(folder).sql(f"""
        SELECT period, phrase, count(*), sum(count(*)) OVER (PARTITION BY period) FROM (
            SELECT period, unnest([words[i] || ' ' || words[i + 1] FOR i IN range(1, len(words))]) AS phrase
            FROM (SELECT strftime(created_utc, '%Y%m') AS period, {WORDS} AS words FROM {DEDUPLICATED_COMMENTS})
        ) WHERE period LIKE '2017%' GROUP BY period, phrase
    """).fetchall()
    estimated = {
        row[:2]: row[2]
        for row in collect_sorted(topics.approx_frequent_phrases(spark, folder))
    }
    assert estimated and estimated.keys() <= {row[:2] for row in exact}
    for period, phrase, occurrences, total in exact:
        if (period, phrase) in estimated:
            assert (
                occurrences
                >= 0.0005 * total
                >= abs(estimated[period, phrase] - occurrences)
            )
        else:
            assert occurrences * 1000 < total
