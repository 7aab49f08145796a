"""Tests for author activity schedules and subreddit breakdowns."""

import pytest

from hubbub.jobs.profiles import build_author_activity, read_author_activity, user_stats
from hubbub.operators import profiles
from hubbub.sources import schemas
from hubbub.sources.versions import read_report
from tests.builders import to_epoch, make_df, write_rows
from tests.comparison import collect_sorted
from tests.query_plans import get_physical_plan
from tests.small_forum import COMMENTS, HISTORY, REGISTRY

TABLES = {
    "history": (schemas.HISTORY, HISTORY),
    "comments": (schemas.COMMENTS, COMMENTS),
    "registry": (schemas.REGISTRY, REGISTRY),
}


@pytest.fixture(scope="module")
def tables(spark):
    return [make_df(spark, *table) for table in TABLES.values()]


@pytest.fixture
def paths(tmp_path):
    return {name: write_rows(tmp_path / name, *table) for name, table in TABLES.items()}


def collect_nonzero_cells(schedule) -> dict[str, int]:
    return {
        f"{author} {day}.h{hour}": count
        for author, day, *counts in collect_sorted(schedule)
        for hour, count in enumerate(counts, 1)
        if count
    }


def test_schedule_counts_each_comment_once(tables):
    assert collect_nonzero_cells(profiles.user_schedule(*tables)) == {
        "alice 0Sun.h1": 1,
        "alice 1Mon.h6": 1,
        "alice 1Mon.h10": 2,
        "alice 5Fri.h24": 2,
        "bob 1Mon.h24": 1,
        "bob 5Fri.h9": 1,
    }


def test_compat_schedule_counts_rows_and_double_counts_capitalized_authors(tables):
    assert collect_nonzero_cells(profiles.user_schedule(*tables, compat=True)) == {
        "alice 0Sun.h1": 1,
        "alice 1Mon.h10": 3,
        "alice 5Fru.h24": 2,
        "bob 1Mon.h24": 2,
        "bob 5Fru.h9": 1,
    }


def test_requested_authors_get_seven_rows_even_if_inactive(tables):
    schedule = profiles.user_schedule(
        *tables, authors=["BOB", "Nobody"], zone="Asia/Tokyo"
    )
    assert collect_sorted(schedule.groupBy("author").count()) == [
        ("bob", 7),
        ("nobody", 7),
    ]
    assert collect_nonzero_cells(schedule) == {"bob 2Tues.h9": 1, "bob 5Fri.h18": 1}


def test_sum_schedules_adds_elementwise(tables):
    bob_only, both_authors = (
        profiles.user_schedule(*tables, authors=names)
        for names in (["bob"], ["bob", "alice"])
    )
    assert collect_nonzero_cells(
        profiles.sum_schedules(bob_only, both_authors)
    ) == collect_nonzero_cells(both_authors) | {"bob 1Mon.h24": 2, "bob 5Fri.h9": 2}


def test_breakdown_computes_percentages_of_distinct_comments(spark):
    sizes = [475, 76, 52, 47, 34, 34, 26, *[25] * 8, 22]
    rows = [
        {"author": "Sam", "subreddit": f"s{i}", "id": f"{i}-{n}"}
        for i, size in enumerate(sizes)
        for n in range(size)
    ]
    history = make_df(spark, schemas.HISTORY, rows + rows[:50])
    top_rows = collect_sorted(
        profiles.user_breakdown(history, ["sAM"]).select(
            "rank", "total", "percent_label"
        )
    )[:7]
    assert [label for _, _, label in top_rows] == [
        "49.2%",
        " 7.9%",
        " 5.4%",
        " 4.9%",
        " 3.5%",
        " 3.5%",
        " 2.7%",
    ]
    assert {total for _, total, _ in top_rows} == {966}
    assert profiles.user_breakdown(history, ["nobody"]).isEmpty()


def test_read_author_activity_prunes_partitions(spark, paths, tmp_path):
    build_author_activity(spark, **paths, output=str(tmp_path / "activity"))
    activity = read_author_activity(spark, str(tmp_path / "activity"), "BOB")
    assert collect_sorted(activity.select("id", "source")) == [
        ("a3", "history"),
        ("a5", "community"),
    ]
    assert "PartitionFilters: [isnotnull(bucket" in get_physical_plan(activity)
    assert "EqualTo(author,bob)" in get_physical_plan(activity)


def test_user_stats_uses_updated_history_and_is_idempotent(spark, paths, tmp_path):
    listing = {
        "listing_id": 1,
        "id": "n1",
        "author": "BOB",
        "subreddit": "Art",
        "created_utc": to_epoch("2017-01-01T02"),
    }
    source = write_rows(tmp_path / "listings", schemas.HISTORY_LISTINGS, [listing])
    hourly_counts = [int(hour in (2, 24 + 23, 5 * 24 + 8)) for hour in range(168)]
    for _ in range(2):
        summary = user_stats(
            spark,
            source,
            **paths,
            quarantine=str(tmp_path / "bad"),
            output=str(tmp_path / "out"),
        )
        assert collect_sorted(summary) == [("bob", 2, "art", 1, hourly_counts)]
        assert spark.read.parquet(paths["history"]).count() == len(HISTORY) + 1
    assert read_report(spark, str(tmp_path / "out/schedule")).count() == 7
    breakdown = read_report(spark, str(tmp_path / "out/breakdown"))
    assert collect_sorted(breakdown.select("subreddit", "rank")) == [
        ("art", 1),
        ("news", 2),
    ]
