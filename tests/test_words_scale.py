"""Tests that stages with one row per word scale their task count with the input, keeping task size bounded."""

from unittest.mock import patch

import pytest

from hubbub.models import discussion_topics
from hubbub.operators import skew
from hubbub.operators.vocabulary import count_word_uses
from hubbub.sources import schemas, scratch
from tests.builders import make_df
from tests.comparison import collect_sorted
from tests.query_plans import get_physical_plan


@pytest.fixture
def tasks(spark):
    """Set the target to two rows per task and yield a task count above the default parallelism."""
    with patch.object(skew, "_ROWS_PER_TASK", 2, create=True):
        yield spark.sparkContext.defaultParallelism + 9


@pytest.fixture
def comments(spark, tasks):
    rows = [
        {"id": str(n), "link_id": str(n), "subreddit": "a", "body": f"theme{n % 2}"}
        for n in range(2 * tasks)
    ]
    return make_df(spark, schemas.COMMENTS, rows)


def test_word_count_bounds_rows_per_task(comments, tasks):
    word_counts = count_word_uses(comments, "subreddit")
    assert f", {tasks}), REPARTITION_BY_NUM" in get_physical_plan(word_counts)
    assert collect_sorted(word_counts) == [
        ("a", "theme0", tasks),
        ("a", "theme1", tasks),
    ]


def test_topic_discovery_bounds_rows_per_task_and_preserves_session_conf(
    spark, comments, tasks, tmp_path
):
    plans = []
    materialize = scratch.materialize
    original_conf = spark.conf.getAll

    def materialize_spy(df, *args):
        plans.append(get_physical_plan(df))
        return materialize(df, *args)

    with patch.object(scratch, "materialize", materialize_spy):
        topics = discussion_topics.discover_topics(
            comments, make_df(spark, schemas.SUBMISSIONS, []), str(tmp_path), 2, 1
        )
    shuffles = [
        line
        for plan in plans
        for line in plan.splitlines()
        if "ENSURE_REQUIREMENTS" in line
    ]
    assert shuffles and all(f", {tasks})" in line for line in shuffles)
    assert collect_sorted(topics.select("label", "threads")) == [
        ("theme0", tasks),
        ("theme1", tasks),
    ]
    assert spark.conf.getAll == original_conf
