"""What keeps the jobs fast on large, lopsided data: pruned scans, split hot keys and checked broadcasts."""

import re
import shutil
import statistics
from unittest.mock import Mock, patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id

from hubbub.models.circles import cluster_by_modularity
from hubbub.operators import loading, skew
from hubbub.operators.components import connected_components
from hubbub.operators.overlap import count_shared_members
from hubbub.operators.periods import Periods
from hubbub.operators.trends import community_trend
from hubbub.operators.vocabulary import count_word_uses
from hubbub.operators.watchlist import Watchlist
from hubbub.plans.catalog import PLANS
from hubbub.plans.data_folder import YEAR_END, YEAR_START, DataFolder
from hubbub.session import settings
from hubbub.sources import scratch
from hubbub.sources.id_index import IdIndex
from hubbub.sources.tables import append_comments
from tests.builders import make_df
from tests.comparison import assert_matches_sql, get_reference_sql, collect_sorted
from tests.query_plans import get_physical_plan, count_shuffle_records

LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture
def lopsided(spark):
    """Rows of which half share the key 0."""
    return spark.range(60_000, numPartitions=8).withColumn(
        "key", col("id") % 2 * col("id")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_a_lookup_splits_a_hot_key_even_between_two_aggregations(
    as_if_large, lopsided, how
):
    table = lopsided.filter("key < 40000").groupBy("key").count()
    totals = skew.lookup(lopsided, table, ["key"], how).groupBy("key").sum()
    assert len(totals.collect()) == {"left": 30_001, "left_anti": 10_000}.get(
        how, 20_001
    )
    assert "skew=true" in get_physical_plan(totals)


@pytest.mark.parametrize(("k", "phases"), [(3, 1), (500, 2)])
def test_top_k_trims_groups_before_each_shuffle(lopsided, k, phases):
    best = skew.top_k(lopsided, ["key"], [desc("id")], k)
    assert get_physical_plan(best).count(f", {k}, Partial") == phases
    assert collect_sorted(best.filter("key = 0").select("rank", "id")) == [
        (rank, 60_000 - 2 * rank) for rank in range(1, k + 1)
    ]


def test_top_k_shuffles_only_k_rows_of_a_group_from_each_task(lopsided):
    first, second = count_shuffle_records(
        skew.top_k(lopsided.filter("key <= 0"), ["key"], [desc("id")], 500)
    )
    assert second <= first == 8 * 500


def test_the_latest_ids_of_a_whole_table_are_ranked_by_many_tasks(
    spark, as_if_large, awkward_dir
):
    latest = loading.get_latest_ids(DataFolder(spark, awkward_dir).comments, 1100)
    assert "SinglePartition" not in get_physical_plan(latest)
    assert collect_sorted(latest.select("rank")) == [(rank,) for rank in range(1, 1101)]


def test_a_report_has_rows_for_any_number_of_topics(spark):
    watchlist = Watchlist(
        spark.range(120_000).selectExpr("string(id) AS topic", "'%x%' AS pattern")
    )
    grid = watchlist.for_each_topic(spark.range(2))
    assert grid.count() == grid.distinct().count() == 240_000


@pytest.mark.parametrize("table_size", [2000, 40_000])
def test_the_files_that_a_batch_opens_grow_with_neither_the_table_nor_the_batches(
    spark, table_size
):
    def ids(*bounds: int):
        return spark.range(*bounds).selectExpr("lpad(id, 6, '0') AS id")

    open_table = Mock(return_value=ids(table_size))
    index = IdIndex(spark, fold_at=25)
    index.near(ids(1), open_table)
    for first in range(table_size, table_size + 50, 10):
        batch = ids(first - 15, first + 10).union(ids(1))
        near = index.near(batch, open_table)
        assert len(near.inputFiles()) <= 3
        assert collect_sorted(batch.subtract(near)) == collect_sorted(
            ids(first, first + 10)
        )
        index.add(ids(first, first + 10))
    assert open_table.call_count == 2


@pytest.mark.parametrize("loop", ["components", "circles"])
def test_a_loop_keeps_only_a_few_scratch_tables_alive(spark, tmp_path, loop):
    chain = spark.range(200).selectExpr("id + 1 AS high", "id AS low")
    alive = []
    materialize = scratch.materialize

    def counting(*arguments):
        alive.append(len(list(tmp_path.glob("step-*"))))
        return materialize(*arguments)

    with patch.multiple(
        scratch, shared_folder=lambda _: str(tmp_path), materialize=counting
    ):
        if loop == "components":
            connected_components(chain)
        else:
            cluster_by_modularity(
                chain.selectExpr(
                    "stack(2, high, low, low, high) AS (node, neighbor)", "1L AS weight"
                )
            )
    assert len(alive) > 6 and max(alive) <= 5


def test_a_lookup_refuses_keys_that_would_hash_differently(lopsided):
    with pytest.raises(TypeError, match="same types"):
        skew.lookup(lopsided, lopsided.select(col("key").cast("int")), ["key"])


def test_word_counts_merge_the_copies_of_comments_only_once(
    spark, as_if_large, awkward_dir
):
    uses = count_word_uses(DataFolder(spark, awkward_dir).comments, "subreddit")
    uses.collect()
    assert "ReusedExchange" in get_physical_plan(uses)


def test_a_grid_of_periods_is_generated_by_many_tasks(spark, data_root):
    trend = community_trend(
        DataFolder(spark, data_root / "sf0.01").comments,
        None,
        ["%a%"],
        Periods.parse(YEAR_START, YEAR_END, "day"),
    )
    assert trend.select(spark_partition_id()).distinct().count() == 8


def test_slices_spread_a_hot_group(as_if_large, lopsided):
    largest = (
        skew.with_range_slices(lopsided, ["key"], ["id"])
        .groupBy("slice")
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert largest < 4000


@pytest.mark.parametrize(
    "name",
    ["author_flair_history", "domain_leaderboard", "comment_depths", "topic_cascades"],
)
def test_groups_that_span_many_tasks_are_stitched_together(
    spark, as_if_large, awkward_dir, name
):
    assert_matches_sql(
        PLANS[name](spark, str(awkward_dir)).toArrow(),
        awkward_dir,
        get_reference_sql(name),
    )


def test_medians_from_a_histogram_are_exact(spark):
    groups = [[4], [1, 2], [1, 1, 9], [1, 1, 2, 9], [5, 5, 5, 5], [1, 2, 3, 4, 50]]
    values = make_df(
        spark,
        "key int, value int",
        [(key, value) for key, group in enumerate(groups) for value in group],
    )
    medians = (
        skew.mark_median_values(
            values.groupBy("key", "value").count(), ["key"], "value"
        )
        .groupBy("key")
        .avg("middle")
    )
    assert collect_sorted(medians) == list(enumerate(map(statistics.median, groups)))


def test_overlaps_do_not_depend_on_the_tile_size(spark, awkward_dir):
    visits = DataFolder(spark, awkward_dir).history
    tiled, whole = (
        collect_sorted(count_shared_members(visits, "author", "subreddit", side))
        for side in (3, 256)
    )
    assert tiled == whole


@pytest.mark.parametrize(
    ("allowed_bytes", "is_broadcast"),
    [(loading.MAX_BROADCAST_BYTES, True), (100, False)],
)
def test_a_batch_is_broadcast_only_if_it_measures_small(
    spark, as_if_large, awkward_dir, allowed_bytes, is_broadcast
):
    batch = make_df(
        spark,
        "id string, created_utc timestamp_ntz",
        [("c10", None), ("c12", None), ("c1x", None)],
    )
    known = loading.find_existing_ids(
        batch, DataFolder(spark, awkward_dir).comments, allowed_bytes
    )
    assert ("BroadcastExchange" in get_physical_plan(known)) == is_broadcast
    assert "GreaterThanOrEqual(id,c10)" in get_physical_plan(known)
    assert collect_sorted(known.distinct()) == [("c10",), ("c12",)]


@pytest.mark.parametrize(
    "name",
    [
        "trend_matrix",
        "stacked_term_trend",
        "watchlist_trend",
        "topic_spikes",
        "topic_spread",
    ],
)
def test_a_trend_reads_and_lowercases_each_body_once_in_the_jvm(
    spark, awkward_dir, name
):
    plan = get_physical_plan(PLANS[name](spark, str(awkward_dir)))
    assert len(re.findall(r"ReadSchema: .*body", plan)) == 1
    assert plan.count("lower(body") == 1
    assert not re.search("flair|Python|Cartesian|NestedLoop", plan)


@pytest.fixture(scope="module")
def monthly_dir(spark, awkward_dir, tmp_path_factory):
    """The awkward data with its comments in the monthly layout."""
    folder = tmp_path_factory.mktemp("monthly")
    shutil.copytree(
        awkward_dir,
        folder,
        ignore=shutil.ignore_patterns("community_comments.*"),
        dirs_exist_ok=True,
    )
    append_comments(
        DataFolder(spark, awkward_dir).comments,
        str(folder / "community_comments.parquet"),
    )
    return folder


@pytest.mark.parametrize(
    "name", ["trend_matrix", "cross_platform_trend", "topic_spikes", "rising_words"]
)
def test_a_report_on_a_range_reads_bodies_from_its_months_only(
    spark, awkward_dir, monthly_dir, name
):
    report = PLANS[name](spark, str(monthly_dir))
    scans = [
        step
        for step in get_physical_plan(report).split("\n\n")
        if re.search("ReadSchema: .*body", step)
    ]
    assert scans and all("PartitionFilters: [isnotnull(month" in scan for scan in scans)
    assert_matches_sql(report.toArrow(), awkward_dir, get_reference_sql(name))


def test_intermediate_results_go_to_the_configured_shared_folder(spark):
    stored = scratch.materialize(spark.range(3))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path for path in stored.inputFiles()
    )


def test_a_cluster_never_falls_back_on_a_local_folder():
    cluster = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(cluster)
