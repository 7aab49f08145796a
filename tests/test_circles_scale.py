"""Finding circles keeps the graph and its authors off the driver."""

from unittest.mock import patch

from hubbub.models import circles
from hubbub.sources import schemas, scratch
from tests.builders import make_df
from tests.comparison import collect_sorted
from tests.query_plans import get_physical_plan


def test_no_table_of_authors_or_circles_is_broadcast(spark):
    edges = make_df(
        spark,
        "source string, target string, weight long",
        [("a", "b", 2), ("c", "d", 1)],
    )
    comments = scratch.materialize(
        make_df(
            spark, schemas.COMMENTS, [{"id": name, "author": name} for name in "abcd"]
        )
    )
    plans, materialize = [], scratch.materialize

    def recording(rows, *folder):
        plans.append(get_physical_plan(rows))
        return materialize(rows, *folder)

    with (
        patch.object(scratch, "materialize", recording),
        patch.multiple(circles, materialize=recording, reply_graph=lambda _: edges),
    ):
        found = circles.cluster_authors(comments)
    assert collect_sorted(found.select("author", "replies")) == [
        ("a", 2),
        ("b", 2),
        ("c", 1),
        ("d", 1),
    ]
    assert len(plans) > 4 and not any(
        "Broadcast" in plan for plan in [*plans, get_physical_plan(found)]
    )
