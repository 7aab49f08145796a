"""Test batch load output, quarantining and failure recovery. All input is synthetic."""

import json
from functools import partial
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, raise_error, when

from hubbub.jobs import archive, backfill, comment_loader, loads, tweets
from hubbub.operators import loading, threads
from hubbub.sources import files, schemas, tables
from hubbub.sources.landed import unreadable_lines
from hubbub.sources.versions import read_report, list_versions
from tests.builders import at, to_epoch, make_df, write_rows
from tests.comparison import collect_sorted

YEAR_RANGE = ("20171231235959", "20170101000000")
JUNE_EPOCH = to_epoch("2017-06-01")
MORE_COMMENTS_STUB = {"kind": "more", "id": "hidden", "count": 3}


def node(comment_id: str | None, *replies: dict, **fields) -> dict:
    return {
        "id": comment_id,
        "author": "ann",
        "created_utc": JUNE_EPOCH,
        "replies": list(replies),
        **fields,
    }


def thread(*comments: dict, **fields) -> str:
    return json.dumps(
        {
            "subreddit": "News",
            "created_utc": JUNE_EPOCH,
            "comments": list(comments),
            **fields,
        }
    )


def land_thread_docs(folder, *docs: str | None, first_id: int = 0) -> str:
    rows = [
        {"fetch_id": fetch_id, "doc": doc}
        for fetch_id, doc in enumerate(docs, first_id)
    ]
    return write_rows(folder, schemas.THREAD_DOCS, rows)


def read_ids(spark, path) -> list[str]:
    return [
        row_id
        for (row_id,) in collect_sorted(spark.read.parquet(str(path)).select("id"))
    ]


@pytest.fixture
def run_backfill(spark, tmp_path):
    """Return a callable that backfills a table seeded with comment k1."""
    paths = [str(tmp_path / name) for name in ("docs", "comments", "quarantine", "log")]
    tables.append_comments(
        make_df(spark, schemas.COMMENTS, [{"id": "k1", "subreddit": "news"}]), paths[1]
    )
    return partial(backfill.backfill_comments, spark, *paths)


def test_every_comment_is_inserted_skipped_or_failed(spark, run_backfill, tmp_path):
    # The defects in these comments and documents are synthetic.
    deleted = node("k3", author=None, body="a\0b", edited=JUNE_EPOCH)
    comments = (
        node("k1"),
        node("k2"),
        node("k2"),
        deleted,
        node("k4", author="x" * 21),
        node(None),
    )
    land_thread_docs(
        tmp_path / "docs",
        thread(*comments),
        thread(node("lost"), created_utc=0)[:-3],
        None,
    )
    registry = write_rows(
        tmp_path / "registry", schemas.REGISTRY, [{"subreddit": "tech"}]
    )

    assert collect_sorted(run_backfill(*YEAR_RANGE, registry=registry, batches=1)) == [
        (1, "news", 2, 2, 2)
    ]
    assert collect_sorted(run_backfill(*YEAR_RANGE, registry=registry, batches=1)) == [
        (2, "news", 0, 4, 2)
    ]

    stored = tables.scan_comments(spark, str(tmp_path / "comments")).select(
        "id", "author", "body", "edited"
    )
    assert collect_sorted(stored) == [
        ("k1", None, None, None),
        ("k2", "ann", None, False),
        ("k3", "None", "ab", True),
    ]
    failed = spark.read.parquet(str(tmp_path / "quarantine/comments")).select(
        "id", "reason", "column_name"
    )
    assert collect_sorted(failed) == [
        ("k4", "too_long", "author"),
        (None, "null_id", "id"),
    ]
    assert collect_sorted(
        spark.read.parquet(str(tmp_path / "quarantine/documents")).select("fetch_id")
    ) == [(1,), (2,)]
    assert collect_sorted(spark.read.parquet(registry)) == [("news",), ("tech",)]


def test_backfill_filters_by_submission_time_and_community(
    spark, run_backfill, tmp_path
):
    land_thread_docs(
        tmp_path / "docs",
        thread(
            node(
                "c1",
                node("c2", node("c3", created_utc=to_epoch("2019-01-01"))),
                MORE_COMMENTS_STUB,
            ),
            node("c4"),
        ),
        thread(node("c5"), created_utc=to_epoch("2016-12-31 23:59:59")),
        thread(node("c6"), subreddit="tech"),
    )
    run_backfill(*YEAR_RANGE, communities=["NEWS"], batches=1)
    assert read_ids(spark, tmp_path / "comments") == ["c1", "c2", "c3", "c4", "k1"]


def test_resumed_run_keeps_original_batches_when_new_documents_land(
    spark, run_backfill, tmp_path
):
    land_thread_docs(tmp_path / "docs", thread(node("a")), thread(node("a"), node("b")))
    assert collect_sorted(run_backfill(batches=2, stop_after=1)) == [
        (1, "news", 1, 0, 0)
    ]
    land_thread_docs(tmp_path / "docs", thread(node("later")), first_id=10)
    with pytest.raises(ValueError, match="unfinished"):
        run_backfill(*YEAR_RANGE)
    assert collect_sorted(run_backfill()) == [(1, "news", 2, 1, 0)]
    assert read_ids(spark, tmp_path / "comments") == ["a", "b", "k1"]


def test_batch_retry_after_crash_is_idempotent(spark, run_backfill, tmp_path):
    land_thread_docs(tmp_path / "docs", thread(node("a"), node("k1"), node(None)))
    with patch.object(comment_loader, "set_aside", side_effect=OSError), pytest.raises(
        OSError
    ):
        run_backfill()
    assert read_ids(spark, tmp_path / "comments") == ["a", "k1"]
    assert collect_sorted(run_backfill()) == [(1, "news", 1, 1, 1)]
    assert read_ids(spark, tmp_path / "comments") == ["a", "k1"]
    assert read_ids(spark, tmp_path / "quarantine/comments") == [None]


def test_append_does_not_commit_stale_files_from_killed_run(spark, tmp_path):
    stale_task_dir = (
        tmp_path / "_temporary/0/task_202401010000000000_0001_m_000000/month=unknown"
    )
    write_rows(stale_task_dir, schemas.COMMENTS, [{"id": "a"}])
    tables.append_comments(
        make_df(spark, schemas.COMMENTS, [{"id": "a"}]), str(tmp_path)
    )
    assert read_ids(spark, tmp_path) == ["a"]


def test_thread_parsing_has_no_depth_limit(spark):
    depth = 12_000
    doc = (
        '{"subreddit": "deep", "comments": ['
        + '{"id": "x", "replies": [' * depth
        + "]}" * (depth + 1)
    )
    docs = make_df(
        spark,
        schemas.THREAD_DOCS,
        [{"fetch_id": 1, "doc": doc}, {"fetch_id": 2, "doc": doc[:-1]}],
    )
    parsed = threads.walk_threads(
        docs, wanted=lambda community, created_utc: community == "deep"
    )
    assert collect_sorted(
        threads.flatten_threads(parsed).agg(count("*"), F.max("depth"))
    ) == [(depth, depth)]
    assert collect_sorted(
        threads.filter_malformed_documents(parsed).select("fetch_id")
    ) == [(2,)]


def test_submission_load_from_json_lines_is_idempotent(spark, tmp_path):
    results = [
        {"id": "s1", "title": "x" * 1001},
        {"id": "s1", "title": "first sound copy"},
        {"id": "s1", "title": "later copy"},
        {"id": "s2", "title": "same second"},
        {"id": "s3", "created_utc": to_epoch("2017-12-31 23:59:59.5")},
        {"id": "s4", "subreddit": "tech"},
    ]
    defaults = {"subreddit": "News", "created_utc": JUNE_EPOCH}
    lines = (
        json.dumps({"result_id": n} | defaults | row) for n, row in enumerate(results)
    )
    (tmp_path / "results.json").write_text("\n".join(lines))
    paths = [
        str(tmp_path / name) for name in ("results.json", "submissions", "quarantine")
    ]
    load = partial(
        loads.load_submissions,
        spark,
        *paths,
        *YEAR_RANGE,
        communities=["news"],
        source_format="json",
    )

    assert collect_sorted(load()) == [(2, 1, 1)]
    assert collect_sorted(load()) == [(0, 4, 0)]
    stored = tables.read_table(spark, paths[1], schemas.SUBMISSIONS).select(
        "subreddit", "title", "created_utc"
    )
    assert collect_sorted(stored) == [
        ("News", title, at("2017-06-01"))
        for title in ("first sound copy", "same second")
    ]
    failed = spark.read.parquet(paths[2]).select("result_id", "reason", "column_name")
    assert collect_sorted(failed) == [(0, "too_long", "title")]


def test_malformed_lines_are_quarantined_without_dropping_valid_submissions(
    spark, tmp_path
):
    # Deliberately corrupt two lines: one has a type mismatch and one is truncated.
    lines = [
        json.dumps(
            {
                "result_id": n,
                "id": f"s{n}",
                "created_utc": JUNE_EPOCH,
                "score": n or "n/a",
            }
        )
        for n in range(4)
    ]
    lines[2] = lines[2][:30]
    (tmp_path / "results.json").write_text("\n\n".join(lines))
    paths = [
        str(tmp_path / name) for name in ("results.json", "submissions", "quarantine")
    ]
    for counts in [(2, 0, 2), (0, 2, 2)]:
        assert collect_sorted(
            loads.load_submissions(spark, *paths, *YEAR_RANGE, source_format="json")
        ) == [counts]
    assert read_ids(spark, paths[1]) == ["s1", "s3"]
    quarantined = collect_sorted(
        unreadable_lines(spark, paths[2]).selectExpr(
            "endswith(file, 'results.json')", "line"
        )
    )
    assert quarantined == [(True, lines[0]), (True, lines[2])]


def test_mistyped_node_values_are_coerced_to_column_types(spark):
    mistyped = node(
        7,
        body="half \ud800",
        author={"name": "x"},
        edited=True,
        created=5,
        created_utc="soon",
    )
    parsed = threads.walk_threads(
        make_df(spark, schemas.THREAD_DOCS, [{"fetch_id": 1, "doc": thread(mistyped)}])
    )
    fields = parsed.select("comment.*").select(
        "id", "body", "author", "edited", "created", "created_utc"
    )
    assert collect_sorted(fields) == [("7", "half ?", None, "true", 5.0, None)]


def test_batch_count_is_derived_from_source_file_size(spark, run_backfill, tmp_path):
    source = land_thread_docs(
        tmp_path / "docs", *(thread(node(comment_id)) for comment_id in "abcd")
    )
    run_backfill(batch_bytes=files.size_in_bytes(spark, source) // 2 + 1)
    assert sorted(
        files.list_partition_values(spark, str(tmp_path / "log/run=1"), "batch")
    ) == ["0", "1"]


def test_archive_backfill_inserts_only_missing_comments(spark, tmp_path):
    target = write_rows(
        tmp_path / "comments",
        schemas.COMMENTS,
        [{"id": "a"}, {"id": "b", "body": "old"}],
    )
    records = [
        ("a", "News", None),
        ("b", "News", "new"),
        ("c", None, "x"),
        ("c", "Rare", "y"),
        ("d", "News", "\0"),
    ]
    rows = [
        {"record_id": n, "id": i, "subreddit": s, "body": b}
        for n, (i, s, b) in enumerate(records)
    ]
    source = write_rows(tmp_path / "archive", schemas.ARCHIVE_COMMENTS, rows)
    quarantine, report, registry = (
        str(tmp_path / name) for name in ("quarantine", "report", "registry")
    )
    for outcome in ("inserted", "same"):
        result = archive.backfill_from_archive(
            spark, source, target, quarantine, report, registry=registry
        )
        assert collect_sorted(result.select("id", "outcome")) == list(
            zip("abcd", ["same", "differs", outcome, "failed"])
        )
        assert ("rare", outcome, 1) in collect_sorted(read_report(spark, report))
        assert (read_ids(spark, target), read_ids(spark, quarantine)) == (
            ["a", "b", "c"],
            ["d"],
        )
    assert collect_sorted(spark.read.parquet(registry)) == [("rare",)]


def test_tweet_upsert_keeps_latest_fetch_regardless_of_load_order(spark, tmp_path):
    target = str(tmp_path / "tweets")
    for day, likes in [(2, None), (1, 9), (1, 9)]:
        page = {"page_id": day, "fetched_at": at(f"2018-02-0{day}"), "account": "Ann"}
        entries = [None, {"id_str": "t", "favorite_count": likes}]
        source = write_rows(
            tmp_path / f"pages{day}",
            schemas.TIMELINE_PAGES,
            [page | {"tweets": entries}],
        )
        table = tweets.load_timelines(spark, source, target)
    actual = table.select(
        "account", "favorite_count", "hashtags", "first_fetched", "last_fetched"
    )
    assert collect_sorted(actual) == [
        ("ann", None, [], at("2018-02-01"), at("2018-02-02"))
    ]
    assert list_versions(spark, target) == [0, 1]


def test_existing_comments_count_toward_history_limit(spark, tmp_path):
    listings = [
        ("old", "Ann", 1),
        ("kept", "ann", 2),
        ("stored", "ANN", 3),
        ("untimed", "ann", None),
        (None, "ann", 4),
    ]
    listings.append(("unasked", "bob", 1))
    rows = [
        {"listing_id": n, "id": i, "author": a, "created_utc": t}
        for n, (i, a, t) in enumerate(listings)
    ]
    source = write_rows(tmp_path / "listings", schemas.HISTORY_LISTINGS, rows)
    target = str(tmp_path / "history")
    quarantine = str(tmp_path / "quarantine")
    tables.append_history(make_df(spark, schemas.HISTORY, [{"id": "stored"}]), target)
    for _ in range(2):
        assert collect_sorted(
            loads.load_author_history(
                spark, source, target, quarantine, ["ann"], length=2
            )
        ) == [("ann", 2)]
        assert read_ids(spark, target) == ["kept", "stored"]
        assert read_ids(spark, quarantine) == [None]


def test_failed_history_append_leaves_no_partial_output(spark, tmp_path):
    tables.append_history(
        make_df(spark, schemas.HISTORY, [{"id": "stored"}]), str(tmp_path)
    )
    df = (
        make_df(spark, schemas.HISTORY, [{"id": str(number)} for number in range(40)])
        .repartition(4)
        .checkpoint()
    )
    failing_df = df.withColumn(
        "body", when(col("id") == "7", raise_error("lost the disk")).cast("string")
    )
    with pytest.raises(Exception, match="lost the disk"):
        tables.append_history(failing_df, str(tmp_path))
    assert read_ids(spark, tmp_path) == ["stored"]
    assert len(list(tmp_path.iterdir())) == 1


def test_validation_splits_feed_without_modifying_rows(spark, awkward_dir, tmp_path):
    source = str(awkward_dir / "comment_feed.parquet")
    rejected = loads.screen_comments(
        spark, source, str(tmp_path / "accepted"), str(tmp_path / "quarantine")
    )
    accepted = tables.read_table(
        spark, str(tmp_path / "accepted"), schemas.COMMENT_FEED
    )
    combined = accepted.union(rejected.select(*accepted.columns))
    feed = spark.read.parquet(source)
    assert combined.count() == feed.count() > rejected.count() > 0
    assert combined.exceptAll(feed).isEmpty()


def test_latest_ids_are_ranked_across_whole_table(spark):
    rows = [
        ("a", at("2017-01-02")),
        ("b", at("2017-01-02")),
        ("c", None),
        ("d", at("2017-01-01")),
    ]
    latest = loading.get_latest_ids(
        make_df(spark, "id string, created_utc timestamp_ntz", rows), 3
    )
    assert collect_sorted(latest.select("rank", "id")) == [(1, "c"), (2, "b"), (3, "a")]
