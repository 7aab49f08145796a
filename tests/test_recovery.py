"""Tests that results stay correct under repeated shuffle output loss, as caused by executor failures."""

import pytest

from hubbub.plans.catalog import PLANS
from tests.comparison import assert_matches_sql, get_reference_sql
from tests.losses import losing_shuffle_output


@pytest.mark.parametrize(
    "name", ["author_flair_history", "comment_depths", "merge_comment_edits"]
)
def test_plan_recomputes_lost_shuffle_output(spark, awkward_dir, name):
    with losing_shuffle_output(spark):
        result = PLANS[name](spark, str(awkward_dir)).toArrow()
    assert_matches_sql(result, awkward_dir, get_reference_sql(name))
