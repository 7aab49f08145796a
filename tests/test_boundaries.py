"""Boundary-condition tests for reports, with hand-computed expected results."""

from datetime import date, timedelta

import pytest

from hubbub.jobs.trends import report_stacked_communities
from hubbub.plans.catalog import PLANS
from hubbub.sources import schemas
from tests.builders import at, write_rows
from tests.comparison import collect_sorted


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that writes input tables and runs a plan. Comments default to sequential IDs and one community."""

    def run_plan(
        plan_name: str, comments: list[dict], **extra_tables: list[dict]
    ) -> list[tuple]:
        defaults = {"subreddit": "news", "author": "ann"}
        tables = extra_tables | {
            "community_comments": [
                {"id": f"c{n}"} | defaults | row for n, row in enumerate(comments)
            ]
        }
        for table, schema in schemas.STORED_TABLES.items():
            write_rows(tmp_path / f"{table}.parquet", schema, tables.get(table, []))
        return collect_sorted(PLANS[plan_name](spark, str(tmp_path)))

    return run_plan


def make_timestamped_rows(*timestamps: str, **fields) -> list[dict]:
    return [{"created_utc": at(timestamp)} | fields for timestamp in timestamps]


def test_gap_of_exactly_30_minutes_continues_session(report):
    timestamps = "2017-01-01 23:45", "2017-01-02 00:15", "2017-01-02 00:45:00.000001"
    first, second, third = map(at, timestamps)
    assert report("author_sessions", make_timestamped_rows(*timestamps)) == [
        ("ann", 1, first, second, 2),
        ("ann", 2, third, third, 1),
    ]


def test_exactly_three_times_the_baseline_is_a_spike(report):
    baseline_rows = (
        make_timestamped_rows(
            *(str(date(2017, 1, 10) - timedelta(days)) for days in range(1, 29)),
            body="tax vote",
        )
        * 2
    )
    comments = (
        baseline_rows
        + make_timestamped_rows("2017-01-10", body="tax vote") * 5
        + make_timestamped_rows("2017-01-10 23:59:59", body="tax")
    )
    terms = [{"topic": word, "pattern": f"%{word}%"} for word in ("tax", "vote")]
    assert report("topic_spikes", comments, watch_terms=terms) == [
        ("tax", date(2017, 1, 10), 6, 2.0, 3.0)
    ]


def test_migration_is_not_counted_across_inactive_month(report):
    comments = make_timestamped_rows(
        "2016-12-31", "2017-03-01"
    ) + make_timestamped_rows("2017-01-01", subreddit="Tech")
    assert report("community_migration", comments) == [("201701", "news", "tech", 1)]


def test_collection_gap_requires_six_empty_hours(report):
    gaps = report(
        "collection_gaps",
        make_timestamped_rows(
            "2017-01-01 00:59:59", "2017-01-01 07:00", "2017-01-01 13:59:59"
        ),
    )
    assert gaps == [
        (
            "news",
            at("2017-01-01 01:00"),
            at("2017-01-01 07:00"),
            6,
            pytest.approx(6 * 3 / 14),
        )
    ]


def test_missing_parents_include_only_comments_absent_from_all_communities(report):
    orphan_replies = make_timestamped_rows(
        "2017-01-03", "2017-01-02", parent_id="t1_gone", link_id="t3_a"
    )
    other_comments = [
        orphan_replies[0] | {"id": "c0"},
        {"parent_id": "t1_c0", "subreddit": "tech"},
        {"parent_id": "t3_a"},
    ]
    assert report("missing_parent_comments", orphan_replies + other_comments) == [
        ("gone", "news", "t3_a", 2, at("2017-01-02"))
    ]


def test_recall_is_fraction_of_history_comments_collected(report):
    history_entries = [
        ("c0", "News"),
        ("c0", "News"),
        ("x", "news"),
        ("y", "news"),
        ("z", "news"),
        ("w", "unregistered"),
    ]
    history = [
        {"id": comment_id, "subreddit": community, "created_utc": at("2017-05-01")}
        for comment_id, community in history_entries
    ]
    recall = report(
        "collector_recall",
        [{}, {}],
        user_comments=history,
        community_registry=[{"subreddit": "NEWS"}],
    )
    assert recall == [("news", "201705", 4, 1, 0.25)]


def test_community_references_match_inside_urls_and_exclude_self_references(report):
    comments = make_timestamped_rows(
        "2017-02-01",
        "2009-01-01",
        body="see x.example/R/Tech_2/top, /r/tech_2 or /r/news",
    )
    posts = [
        {
            "id": "s",
            "subreddit": "News",
            "author": "None",
            "title": "/r/",
            "selftext": "art /r/art/r/tech_2",
        }
    ]
    assert report(
        "community_references",
        comments,
        submissions=posts,
        community_registry=[{"subreddit": "Art"}],
    ) == [
        ("news", "art", 0, 1, 0, None, True),
        ("news", "tech_2", 2, 1, 1, at("2017-02-01"), False),
    ]


def test_per_source_author_schedules_sum_to_total(report):
    history = [{"id": "c0", "author": "Ann", "created_utc": at("2017-01-01 00:30")}]
    comments = make_timestamped_rows(
        "2017-01-01 05:00", "2017-01-08 00:10", "2017-01-01 23:00"
    ) + make_timestamped_rows("2017-01-01", subreddit="x")
    registry = [{"subreddit": "news"}]
    rows = report(
        "user_schedule_by_source",
        comments,
        user_comments=history,
        community_registry=registry,
    )
    assert len(rows) == 21 and sum(sum(row[4:]) for row in rows) == 6
    sundays = [(*row[1:3], row[4], row[-1]) for row in rows if row[3] == "0Sun"]
    assert sundays == [
        ("community", "news", 1, 1),
        ("history", None, 1, 0),
        ("total", None, 2, 1),
    ]


def test_communities_are_stacked_in_requested_order(spark, tmp_path):
    comments = [
        ("art", "tax vote"),
        ("Zoo", "tax"),
        ("zoo", "vote"),
        ("zoo", "other"),
        ("unasked", "tax"),
    ]
    rows = [
        {"id": str(n), "subreddit": s, "body": b, "created_utc": at("2017-01-01")}
        for n, (s, b) in enumerate(comments)
    ]
    paths = write_rows(tmp_path / "comments", schemas.COMMENTS, rows), str(
        tmp_path / "chart"
    )
    report_args = (
        ["Zoo", "silent", "art", "ZOO"],
        ["%tax%", "%vote%"],
        "day",
        "20170102000000",
        "20170101000000",
    )
    chart_df = report_stacked_communities(spark, *paths, *report_args)
    assert chart_df.count() == 6
    assert collect_sorted(chart_df.filter("period = '20170101'").drop("period")) == [
        ("art", 3, 1, 1, 2, 3),
        ("silent", 2, 1, 0, 2, 2),
        ("zoo", 1, 1, 2, 0, 2),
    ]
