"""Tests for merge, compaction and registration jobs: rewrite scope, atomicity and idempotency."""

from unittest.mock import patch

import pytest

from hubbub.functions.times import TimeRange
from hubbub.jobs import maintenance, merges
from hubbub.sources import files, schemas, tables
from hubbub.sources.ranged import RangePartitionedTable
from hubbub.sources.versions import list_versions
from tests.builders import at, to_epoch, make_df, write_rows
from tests.comparison import collect_sorted
from tests.query_plans import get_physical_plan
from tests.small_forum import COMMENTS


@pytest.fixture
def comments(tmp_path) -> str:
    return write_rows(tmp_path / "comments", schemas.COMMENTS, COMMENTS)


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "target")


def deliveries(folder, *rows: dict) -> str:
    defaults = {"arrived_at": at("2018-01-01"), "subreddit": "news"}
    feed_rows = [{"delivery_id": n} | defaults | row for n, row in enumerate(rows)]
    return write_rows(folder, schemas.COMMENT_FEED, feed_rows)


def test_community_registration_is_idempotent(spark, comments, tmp_path):
    registry_path = write_rows(
        tmp_path / "registry",
        schemas.REGISTRY,
        [{"subreddit": "NEWS"}, {"subreddit": None}],
    )
    assert collect_sorted(
        maintenance.register_communities(spark, comments, registry_path)
    ) == [("news", False), ("tech", True)]
    assert collect_sorted(
        maintenance.register_communities(spark, comments, registry_path)
    ) == [("news", False), ("tech", False)]
    assert collect_sorted(spark.read.parquet(registry_path)) == [
        ("NEWS",),
        ("tech",),
        (None,),
    ]


def test_consolidation_labels_rows_by_community_and_replaces_previous_output(
    spark, target, tmp_path
):
    for name, expected in [("007", ["007"]), ("news", ["007", "news"])]:
        write_rows(
            tmp_path / "store" / f"table={name}",
            schemas.COMMENTS,
            [{"id": "a", "body": "森🚀"}, {"id": "a"}],
        )
        summary = maintenance.consolidate_community_tables(
            spark, str(tmp_path / "store"), target
        )
        assert collect_sorted(summary) == [
            (community, "unknown", 2, 1, 2) for community in expected
        ]


def test_compacted_table_scan_prunes_months_and_pushes_down_community_filter(
    spark, comments, target
):
    compacted = maintenance.compact_comments(spark, comments, target)
    assert len(compacted.inputFiles()) == 3
    tables.append_comments(
        make_df(spark, schemas.COMMENTS, [COMMENTS[6] | {"id": "new"}]), target
    )
    january = tables.scan_comments(
        spark, target, ["TECH"], TimeRange.parse("20170101000000", "20170131000000")
    )
    assert collect_sorted(january.select("id", "subreddit")) == [
        ("b1", "Tech"),
        ("new", "Tech"),
    ]
    assert "PartitionFilters: [isnotnull(month" in get_physical_plan(january)
    assert "EqualTo(community,tech)" in get_physical_plan(january)


def test_compaction_with_missing_ids_is_not_published(spark, comments, target):
    with patch.object(maintenance, "best_copies", lambda df: df.filter("id <> 'a2'")):
        with pytest.raises(RuntimeError, match="1 ids"):
            maintenance.compact_comments(spark, comments, target)
    assert list_versions(spark, target) == []


def test_vote_upsert_is_atomic_and_idempotent(spark, target, tmp_path):
    submissions_path = write_rows(
        tmp_path / "submissions",
        schemas.SUBMISSIONS,
        [{"id": "a", "score": 5, "ups": 6}],
    )
    results = [
        {"result_id": 1, "id": "a", "score": 2},
        {"result_id": 2, "id": "b", "ups": 1},
    ]
    source = write_rows(tmp_path / "results", schemas.SUBMISSION_RESULTS, results)
    merges.build_submission_votes(spark, submissions_path, target)

    with patch.object(files, "write_text", side_effect=OSError), pytest.raises(OSError):
        merges.upsert_submission_votes(spark, source, target)
    assert collect_sorted(
        merges.votes_table(spark, target).read().select("id", "score")
    ) == [("a", 5)]

    for action_a, action_b in [("updated", "inserted"), ("kept", "kept")]:
        merged = merges.upsert_submission_votes(spark, source, target).select(
            "id", "score", "ups", "action"
        )
        assert collect_sorted(merged) == [
            ("a", 2, 6, action_a),
            ("b", None, 1, action_b),
        ]
        assert list_versions(spark, target) == [0, 1]


def test_edits_and_deletions_are_applied_once(spark, target, tmp_path):
    existing_rows = [
        {"id": comment_id, "subreddit": "news", "body": "old"}
        for comment_id in ("a000001", "b000001", "c000001")
    ]
    merges.build_comment_texts(
        spark,
        write_rows(tmp_path / "comments", schemas.COMMENTS, existing_rows),
        target,
    )
    feed_path = deliveries(
        tmp_path / "feed",
        {"id": "a000001", "body": "new"},
        {"id": "b000001", "body": "[removed]"},
    )
    for _ in range(2):
        merges.merge_comment_edits(spark, feed_path, target)
        texts = merges.texts_table(spark, target).read()
        assert collect_sorted(texts) == [("a000001", "new"), ("c000001", "old")]
    assert list_versions(spark, target) == [0, 1]


def test_single_edit_rewrites_small_fraction_of_table(
    spark, data_root, target, tmp_path
):
    merges.build_comment_texts(
        spark, str(data_root / "sf0.1/community_comments.parquet"), target
    )
    before = merges.texts_table(spark, target).read()
    edited_id = before.first().id
    merges.merge_comment_edits(
        spark, deliveries(tmp_path / "feed", {"id": edited_id, "body": "new"}), target
    )
    after = merges.texts_table(spark, target).read()
    assert (
        collect_sorted(after.subtract(before)) == [(edited_id, "new")]
        and after.count() == before.count()
    )
    assert spark.read.parquet(f"{target}/version=1").count() < before.count() / 8


def test_range_partitions_split_on_growth_and_are_dropped_when_empty(spark, target):
    def make_ids(*keys: str):
        return make_df(spark, "id string", [(key,) for key in keys])

    table = RangePartitionedTable(spark, target, schemas.struct(id=schemas.TEXT))
    table.replace(make_ids(*(f"m{number:03}" for number in range(1000))))
    new_ids = make_ids("", "a", *(f"z{number}" for number in range(1000)))
    expected = collect_sorted(table.read([0, 2, 3]).union(new_ids))
    table.replace(table.read([0, 3]).union(new_ids), [0, 1, 3])
    assignments = collect_sorted(table.read().select("id", table.range_number()))
    assert [(key,) for key, _ in assignments] == expected and assignments[-1][1] > 4
    assert assignments == [
        (key, number)
        for number in range(assignments[-1][1] + 1)
        for (key,) in collect_sorted(table.read([number]))
    ]


def test_incremental_refreshes_match_single_combined_refresh(spark, comments, tmp_path):
    late_rows = [
        {
            "id": comment_id,
            "created_utc": to_epoch("2017-12-29 10:00"),
            "body": "a cia b",
        }
        for comment_id in "xyz"
    ]
    feed_paths = [
        deliveries(tmp_path / "feed/1", *late_rows[:2]),
        deliveries(tmp_path / "feed/2", *late_rows[1:]),
    ]
    results = []
    for name, sources in {
        "apart": feed_paths,
        "together": [str(tmp_path / "feed")],
    }.items():
        merges.build_daily_counts(spark, comments, str(tmp_path / name), "% cia %")
        for source in sources:
            daily_counts = merges.refresh_daily_counts(
                spark, source, comments, str(tmp_path / name), "% cia %"
            )
        results.append(collect_sorted(daily_counts))
    assert (
        results[0] == results[1]
        and ("news", at("2017-12-29").date(), 4, 4, True) in results[0]
    )


def test_refresh_rewrites_only_affected_month_partitions(
    spark, comments, target, tmp_path
):
    late_row = {
        "id": "late",
        "created_utc": to_epoch("2017-12-29 10:00"),
        "body": "a cia b",
    }
    feed_path = deliveries(
        tmp_path / "feed",
        late_row,
        late_row,
        {"id": "a1", "created_utc": to_epoch("2017-01-01")},
    )
    merges.build_daily_counts(spark, comments, target, "% cia %")
    for _ in range(2):
        daily_counts = merges.refresh_daily_counts(
            spark, feed_path, comments, target, "% cia %"
        )
        assert collect_sorted(daily_counts.filter("refreshed")) == [
            ("news", at("2017-12-29").date(), 2, 2, True)
        ]
        assert daily_counts.count() == 5
    assert list_versions(spark, target) == [0, 1]
    assert files.list_partition_values(spark, f"{target}/version=1", "month") == [
        "201712"
    ]
