"""Streaming jobs across batch boundaries, failures and restarts. All deliveries are made up for the tests."""

import json
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import timedelta
from functools import partial
from itertools import count
from pathlib import Path
from unittest.mock import Mock, patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from hubbub.jobs import comment_loader
from hubbub.plans import live
from hubbub.plans.catalog import PLANS
from hubbub.session import settings
from hubbub.sources import schemas
from hubbub.sources.landed import unreadable_lines
from hubbub.sources.tables import append_comments
from hubbub.streaming import (
    batch_log,
    first_deliveries,
    ingest,
    intake,
    monitors,
    tallies,
)
from hubbub.streaming.feed import (
    Feed,
    append_to_table,
    read_comment_stream,
    dedupe_stream,
    split_by_arrival,
    run_with_restarts,
)
from hubbub.streaming.intake import close_feed, late_deliveries
from hubbub.streaming.results import ResultTable
from tests.builders import at, to_epoch, make_df, write_rows
from tests.comparison import assert_matches_sql, get_reference_sql, collect_sorted

# The clocks of the test session's time zone go forward during the following day.
START = at("2018-03-10 12:00")
ID_COUNTER = count()


@pytest.fixture
def feed(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield Feed(str(tmp_path / "landing"), str(tmp_path / "checkpoint"))


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


def at_minute(number: float):
    return START + timedelta(minutes=number)


def delivery(name: str | None, arrival: float, **fields) -> dict:
    landed = {
        "delivery_id": next(ID_COUNTER),
        "arrived_at": at_minute(arrival),
        "created_utc": to_epoch(at_minute(arrival)),
    }
    return landed | {"id": name, "subreddit": "News", "author": "ann"} | fields


def land(feed: Feed, *rows: dict) -> None:
    write_rows(Path(feed.landing), schemas.COMMENT_FEED, list(rows))


def count_state_rows(queries) -> int:
    return sum(
        operator.numRowsTotal for operator in queries[-1].lastProgress.stateOperators
    )


def list_recorded_batches(feed: Feed) -> list[int]:
    return sorted(
        int(folder.name) for folder in Path(feed.checkpoint, "recorded").iterdir()
    )


def poll_until_closed(spark, feed: Feed, queries, *batches: list[dict]) -> None:
    try:
        for step in [
            *(partial(land, feed, *rows) for rows in batches),
            partial(close_feed, spark, feed),
        ]:
            step()
            for query in queries:
                query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()


def read_ids(spark, path: str) -> list[str]:
    return [name for (name,) in collect_sorted(spark.read.parquet(path).select("id"))]


def test_ingest_stores_each_id_once_through_a_crash_and_a_new_checkpoint(
    spark, feed, output, tmp_path
):
    paths = output, str(tmp_path / "quarantine")
    counts = str(tmp_path / "counts")
    ingest.ingest_stream(spark, feed, *paths, counts)
    assert not Path(output).exists()

    land(feed, delivery("a", 0), delivery("b", 30, author="x" * 21), delivery("a", 31))
    ingest.ingest_stream(spark, feed, *paths, counts)
    assert collect_sorted(ingest.stream_counts(spark, counts).read()) == [
        ("news", 1, 1, 1, at_minute(31))
    ]

    land(
        feed,
        delivery("b", 60),
        delivery("a", 9000),
        delivery("late", 9001, created_utc=to_epoch("2016-01-01")),
    )
    with patch.object(comment_loader, "set_aside", side_effect=OSError), pytest.raises(
        StreamingQueryException
    ):
        ingest.ingest_stream(spark, feed, *paths, counts)
    assert count_state_rows(ingest.ingest_stream(spark, feed, *paths, counts)) == 0
    assert collect_sorted(ingest.stream_counts(spark, counts).read()) == [
        ("news", 3, 2, 1, at_minute(9001))
    ]

    ingest.ingest_stream(spark, replace(feed, checkpoint=str(tmp_path / "new")), *paths)
    assert [read_ids(spark, path) for path in paths] == [["a", "b", "late"], ["b"]]


def test_a_running_ingest_picks_up_json_files_of_its_communities(
    spark, feed, output, tmp_path
):
    polling = replace(
        feed, communities=["NEWS"], source_format="json", interval="100 milliseconds"
    )
    (query,) = ingest.ingest_stream(
        spark, polling, output, str(tmp_path / "quarantine")
    )
    try:
        for name, community in [("elsewhere", "tech"), ("wanted", "news")]:
            (tmp_path / name).write_text(
                json.dumps(delivery(name, 0, subreddit=community), default=str)
            )
            (tmp_path / name).rename(Path(feed.landing) / f"{name}.json")
            query.processAllAvailable()
    finally:
        query.stop()
    assert read_ids(spark, output) == ["wanted"]


def test_a_polling_ingest_sets_broken_lines_aside_and_restarts_itself(
    spark, feed, output, tmp_path
):
    # One line is cut off and one mistyped, on purpose.
    lines = [json.dumps(delivery(name, 0), default=str) for name in "abcd"]
    lines[1:3] = lines[1][:40], lines[2].replace(
        '"created_utc": ', '"created_utc": "soon", "was": '
    )
    Path(feed.landing, "first.json").write_text("\n".join(lines))
    polling = replace(
        feed, communities=["news"], source_format="json", interval="100 milliseconds"
    )
    quarantine = str(tmp_path / "quarantine")
    failures = [OSError("lost the disk")]

    def append_then_fail(rows, path):
        append_comments(rows, path)
        if failures:
            raise failures.pop()

    with ThreadPoolExecutor(1) as pool:
        options = {"wait_seconds": 0.1, "max_restarts": 3, "append": append_then_fail}
        job = pool.submit(
            ingest.ingest_unattended, spark, polling, output, quarantine, **options
        )
        while not job.done() and not Path(feed.checkpoint, "ingest/commits/0").exists():
            time.sleep(0.1)
        for query in spark.streams.active:
            query.stop()
    assert collect_sorted(job.result()) == [
        ("news", "inserted", 2, 1),
        (None, "unreadable", 2, 1),
    ]
    assert read_ids(spark, output) == ["a", "d"]
    assert collect_sorted(unreadable_lines(spark, quarantine).select("line")) == sorted(
        [(lines[1],), (lines[2],)]
    )


def test_an_interrupt_stops_the_query_without_a_restart():
    query = Mock(**{"awaitTermination.side_effect": KeyboardInterrupt})
    with pytest.raises(KeyboardInterrupt):
        run_with_restarts(lambda: query, 0, None)
    assert query.awaitTermination.call_count == query.stop.call_count == 1


def test_closing_waits_for_the_backlog(spark, feed, output):
    for hour in range(4):
        land(feed, delivery(f"c{hour}", 60 * hour))
        time.sleep(0.02)
    close_feed(spark, feed)
    monitors.monitor_feed(spark, replace(feed, files_per_batch=1), output)
    assert collect_sorted(spark.read.parquet(output).select("deliveries")) == [(1,)] * 4


def test_a_polling_monitor_quarantines_what_lands_too_far_out_of_order(
    spark, feed, output
):
    queries = monitors.monitor_feed(
        spark, replace(feed, interval="100 milliseconds"), output
    )
    poll_until_closed(
        spark,
        feed,
        queries,
        [delivery("a", 300)],
        [delivery("behind", 5), delivery("just", 291)],
    )
    assert collect_sorted(late_deliveries(spark, feed).select("id")) == [("behind",)]
    assert collect_sorted(
        spark.read.parquet(output).select("hour_start", "deliveries")
    ) == [(at_minute(240), 1), (at_minute(300), 1)]


def test_volume_holds_no_ids_in_state_yet_never_counts_a_replay(spark, feed, output):
    day, sizes = 24 * 60, []
    replays = [
        delivery("a", arrival, created_utc=to_epoch(START))
        for arrival in (day, 20 * day)
    ]
    for rows in (
        [delivery(name, 0) for name in "aabc"],
        [replays[0], delivery("d", 19 * day)],
        replays[1:],
    ):
        land(feed, *rows)
        queries = tallies.track_volume(spark, feed, output)
        sizes.append(count_state_rows(queries))
    assert sizes == [0, 0, 0]
    volume = tallies.comment_volume(spark, output).read()
    assert collect_sorted(volume) == [
        ("news", "2018031012", 3),
        ("news", "2018032912", 1),
    ]
    assert late_deliveries(spark, feed).isEmpty()


def test_volume_counts_a_comment_once_however_late_or_out_of_order_it_lands(
    spark, feed, output
):
    year = 365 * 24 * 60
    old = partial(delivery, created_utc=to_epoch(START))
    for rows in (
        [
            old("a", 0),
            delivery("untimed", 1, created_utc=None),
            old("late", year),
            old(None, year),
        ],
        [
            old("behind", 5),
            old("untimed", year + 1),
            old("late", 2 * year, subreddit="NEWS"),
            old("a", 2 * year),
        ],
    ):
        land(feed, *rows)
        tallies.track_volume(spark, feed, output)
    assert collect_sorted(tallies.comment_volume(spark, output).read()) == [
        ("news", "2018031012", 4)
    ]


def test_cheap_deduplication_keeps_late_comments(spark, feed, output):
    for rows in (
        [delivery("a", 0), delivery("a", 1)],
        [delivery("a", 30), delivery("late", 500, created_utc=0.0)],
    ):
        land(feed, *rows)
        append_to_table(
            dedupe_stream(read_comment_stream(spark, feed), "1 hour"),
            feed,
            "dedupe",
            output,
        )
    assert read_ids(spark, output) == ["a", "late"]


def test_replays_are_recognized_after_their_ids_were_bundled(spark, feed):
    for number, names in enumerate(["ab", "bc", "ad", "ce", "abcdef"]):
        land(feed, *(delivery(name, number) for name in names))
        time.sleep(0.02)
    passed = []
    with patch.object(batch_log, "BATCHES_PER_BUNDLE", 2):
        first_deliveries.for_first_deliveries(
            spark,
            replace(feed, files_per_batch=1),
            "firsts",
            [],
            lambda rows, _: passed.append(rows.collect()),
        )
    assert ["".join(sorted(row.id for row in batch)) for batch in passed] == [
        "ab",
        "c",
        "d",
        "e",
        "f",
    ]
    assert list_recorded_batches(feed) == [4]


def test_a_polling_monitor_retires_the_batches_it_has_consumed_and_bundled(
    spark, feed, output
):
    with patch.object(batch_log, "BATCHES_PER_BUNDLE", 2), patch.object(
        intake, "BATCHES_PER_CLEANUP", 1
    ):
        queries = monitors.detect_bursts(
            spark, replace(feed, interval="100 milliseconds"), output
        )
        poll_until_closed(
            spark,
            feed,
            queries,
            *([delivery(f"c{n}", n, link_id=f"t{n}")] for n in range(3)),
        )
    assert list_recorded_batches(feed) == [2]
    assert collect_sorted(monitors.posting_bursts(spark, output).read()) == [
        ("ann", at_minute(0), at_minute(2), 3, 3)
    ]


def test_a_late_comment_corrects_its_hour_and_a_replayed_batch_does_not(
    spark, feed, output, tmp_path
):
    terms = write_rows(
        tmp_path / "terms", schemas.WATCH_TERMS, [{"topic": "tax", "pattern": "%tax%"}]
    )
    land(
        feed,
        delivery("a", 0, body="TAX"),
        delivery("b", 1, body="nothing"),
        delivery("b", 2, body="tax"),
    )
    tallies.track_topics(spark, feed, terms, output)

    land(
        feed,
        delivery("a", 99_000, body="tax"),
        delivery("c", 99_001, body="t\0ax", created_utc=to_epoch(START)),
    )
    update = ResultTable.update

    def update_then_fail(*arguments):
        update(*arguments)
        raise OSError

    with patch.object(ResultTable, "update", update_then_fail), pytest.raises(
        StreamingQueryException
    ):
        tallies.track_topics(spark, feed, terms, output)
    tallies.track_topics(spark, feed, terms, output)
    assert collect_sorted(tallies.topic_counts(spark, output).read()) == [
        ("tax", "news", "2018031012", 2)
    ]
    with pytest.raises(ValueError, match="not written from the checkpoint"):
        tallies.track_topics(
            spark, replace(feed, checkpoint=str(tmp_path / "new")), terms, output
        )


def test_schedules_count_a_comment_that_the_ingest_job_stored_first(
    spark, feed, output, tmp_path
):
    stored = {"id": "old", "subreddit": "news", "author": "Ann", "created_utc": START}
    comments = write_rows(tmp_path / "comments", schemas.COMMENTS, [stored])
    tallies.track_schedules(spark, feed, comments, output)
    write_rows(tmp_path / "comments", schemas.COMMENTS, [stored | {"id": "new"}])
    land(feed, delivery("old", 0), delivery("new", 1))
    tallies.track_schedules(spark, feed, comments, output)
    assert collect_sorted(tallies.author_schedules(spark, output).read()) == [
        ("ann", 6, 12, 2, 1)
    ]


def test_a_result_table_reads_the_same_after_folding(spark, output):
    table = ResultTable(
        spark, output, "key string, total long", ["key"], merge=F.sum, fold_every=2
    )
    make_df(spark, table.schema, [("a", 100)]).write.parquet(table.starting_folder)
    for batch_id in (0, 1, 1, 2):
        table.update(
            batch_id,
            make_df(spark, table.schema, [("a", 1), (str(batch_id), 5)]).coalesce(1),
        )
    assert collect_sorted(table.read()) == [("0", 5), ("1", 5), ("2", 5), ("a", 103)]
    assert len(table.read().inputFiles()) == 2


def test_hot_windows_grow_across_batches_and_are_then_released(
    spark, feed, output, tmp_path
):
    submissions = write_rows(
        tmp_path / "submissions",
        schemas.SUBMISSIONS,
        [{"name": "t", "title": t} for t in "AB"],
    )
    for arrivals in ([0, 1], [59, 60, 900]):
        land(
            feed,
            *(delivery(f"c{arrival}", arrival, link_id="t") for arrival in arrivals),
        )
        queries = monitors.flag_hot_threads(
            spark, feed, submissions, output, min_comments=2, slide="1 hour"
        )
    assert collect_sorted(monitors.hot_threads(spark, output).read()) == [
        ("t", START, 3, "B")
    ]
    assert count_state_rows(queries) == 1


def test_a_burst_survives_a_batch_boundary_at_exactly_the_gap(spark, feed, output):
    for arrivals in ([0, 10], [20, 30.001, 31, 32]):
        land(
            feed,
            *(
                delivery(f"c{arrival}", arrival, link_id=f"t{int(arrival) // 15}")
                for arrival in arrivals
            ),
        )
        monitors.detect_bursts(spark, feed, output)
    close_feed(spark, feed)
    assert count_state_rows(monitors.detect_bursts(spark, feed, output)) <= 1
    assert collect_sorted(monitors.posting_bursts(spark, output).read()) == [
        ("ann", at_minute(0), at_minute(20), 3, 2),
        ("ann", at_minute(30.001), at_minute(32), 3, 1),
    ]


def test_replies_wait_exactly_a_day_for_their_parents(spark, feed, output):
    day = 24 * 60
    land(feed, delivery("parent", 0), delivery("early", 0, parent_id="t1_slow"))
    monitors.pair_replies(spark, feed, output)
    answers = delivery("just", day, parent_id="t1_parent"), delivery(
        "over", day + 0.001, parent_id="t1_parent"
    )
    land(feed, *answers, delivery("slow", day, author=None), delivery("last", 9 * day))
    assert count_state_rows(monitors.pair_replies(spark, feed, output)) == 1
    assert collect_sorted(spark.read.parquet(output)) == [
        ("early", "slow", "ann", "None", -86400.0),
        ("just", "parent", "ann", "ann", 86400.0),
    ]


def test_only_a_comment_that_draws_a_crowd_is_held_more_than_once(spark, feed, output):
    def crowd(parent: str, *minutes: float) -> list:
        return [
            delivery(f"{parent}@{at}", at, parent_id=f"t1_{parent}") for at in minutes
        ]

    def pair() -> int:
        return count_state_rows(
            monitors.pair_replies(spark, feed, output, replies_per_salt=2)
        )

    day = 24 * 60
    parents = [delivery("hot", 0), delivery("calm", 0)]
    orphans = crowd("slow", 1, 2, 3) + crowd("lost", 1, 2, 3)
    land(feed, *parents, *crowd("calm", 1), *crowd("hot", 1, 2, 3, 4, 60), *orphans)
    comments, replies, copies = 14, 12, 3
    assert pair() == comments + replies + copies
    land(
        feed,
        *crowd("hot", day - 1, day, day + 1),
        delivery("slow", day + 2),
        delivery("last", 9 * day),
    )
    assert pair() == 1
    assert not Path(feed.checkpoint, "crowds", "1").exists()

    in_time = {"calm": [1], "hot": [1, 2, 3, 4, 60, day - 1, day], "slow": [2, 3]}
    expected = sorted(
        (f"{parent}@{at}", parent)
        for parent, minutes in in_time.items()
        for at in minutes
    )
    assert (
        collect_sorted(spark.read.parquet(output).select("id", "parent_comment"))
        == expected
    )


def test_a_replay_is_measured_from_the_previous_delivery(spark, feed, output):
    land(
        feed,
        delivery("a", 10),
        delivery(None, 11),
        delivery(None, 12, created_utc=to_epoch(at_minute(-49))),
    )
    monitors.monitor_feed(spark, feed, output)
    land(
        feed,
        delivery("a", 70),
        delivery("a", 110),
        delivery("a", 170.001, created_utc=None),
    )
    close_feed(spark, feed)
    assert count_state_rows(monitors.monitor_feed(spark, feed, output)) <= 2
    assert collect_sorted(spark.read.parquet(output)) == [
        (at_minute(0), 3, 0, 1, 3660.0),
        (at_minute(60), 2, 2, 0, 0.0),
        (at_minute(120), 1, 0, 0, None),
    ]


@pytest.mark.parametrize(
    "name", [name for name, plan in PLANS.items() if plan.__module__ == live.__name__]
)
def test_a_backlog_read_file_by_file_gives_the_same_result(
    spark, feed, awkward_dir, name
):
    def backlog(data, work, polls, close=False):
        for part in split_by_arrival(data.table("comment_feed"), 3):
            part.coalesce(1).write.mode("append").parquet(feed.landing)
        if close:
            close_feed(spark, feed)
        yield replace(feed, files_per_batch=1)

    with patch.object(live, "_polls", backlog):
        assert_matches_sql(
            PLANS[name](spark, str(awkward_dir)).toArrow(),
            awkward_dir,
            get_reference_sql(name),
        )
