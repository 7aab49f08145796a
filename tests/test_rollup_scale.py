"""Tests that the activity rollup scales its task count with the number of comments, keeping task size bounded."""

from unittest.mock import patch

from hubbub.operators import skew
from hubbub.operators.communities import activity_rollup
from hubbub.sources import schemas
from tests.builders import make_df
from tests.query_plans import get_physical_plan


def test_rollup_bounds_rows_per_task(spark):
    num_tasks = spark.sparkContext.defaultParallelism + 9
    rows = [
        {"id": str(n), "subreddit": "a", "author": f"u{n % 3}", "link_id": "t"}
        for n in range(2 * num_tasks)
    ]
    with patch.object(skew, "_ROWS_PER_TASK", 2, create=True):
        rollup = activity_rollup(make_df(spark, schemas.COMMENTS, rows))
    expected = {
        (name, month, 2 * num_tasks, 3, 1, 0, 0)
        for name in ("a", None)
        for month in ("unknown", None)
    }
    assert set(map(tuple, rollup.collect())) == expected
    assert f", {num_tasks}), REPARTITION_BY_NUM" in get_physical_plan(rollup)
