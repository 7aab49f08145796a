"""Tests for trend operators and reports, using a dataset small enough to verify by hand."""

import pytest

from hubbub.functions.times import GRAINS, TimeRange
from hubbub.jobs.trends import (
    report_community_trend,
    report_stacked_terms,
    report_term_trend,
)
from hubbub.operators import trends
from hubbub.operators.periods import Periods, periods_in_range, build_time_spine
from hubbub.sources import schemas
from hubbub.sources.tables import append_comments
from hubbub.sources.versions import read_report
from tests.builders import at, make_df
from tests.comparison import collect_sorted
from tests.small_forum import COMMENTS

CIA, FBI = "% cia %", "% fbi %"
FOUR_DAYS = Periods.parse("20170101000000", "20170104235959", "day")


@pytest.fixture(scope="module")
def comments(spark):
    return make_df(spark, schemas.COMMENTS, COMMENTS)


@pytest.mark.parametrize(
    ("patterns", "periods", "news", "tech"),
    [
        pytest.param(
            [CIA], FOUR_DAYS, [1, 1, 0, 0], [0, 1, 0, 0], id="repeats count once"
        ),
        pytest.param(
            [FBI],
            FOUR_DAYS,
            [0, 1, 0, 1],
            [0, 0, 0, 0],
            id="a series without matches stays",
        ),
        pytest.param(
            [CIA, FBI], FOUR_DAYS, [1, 1, 0, 1], [0, 1, 0, 0], id="two hits count once"
        ),
        pytest.param(
            ["% CIA %"], FOUR_DAYS, [0] * 4, [0] * 4, id="capitals never match"
        ),
        pytest.param(
            [CIA],
            Periods.parse("20170108000000", "20170101000000", "week"),
            [1, 1],
            [0, 1],
            id="reversed",
        ),
        pytest.param(
            [CIA],
            Periods.parse("20170101000000", "20170108000000", "week", compat=True),
            [1, 2],
            [1, 0],
            id="compat",
        ),
        pytest.param(
            [CIA],
            Periods.parse("20170102120000", "20170102130000", "day"),
            [1],
            [1],
            id="whole day counts",
        ),
        pytest.param(
            [CIA],
            Periods.parse("20170102093000", "20170102110000", "hour"),
            [0, 0],
            [0, 0],
            id="first hour",
        ),
        pytest.param(
            [CIA],
            Periods.parse("20170102080000", "20170102090000", "hour"),
            [0, 1],
            [0, 1],
            id="last hour",
        ),
        pytest.param(
            [CIA],
            Periods.parse("20170102091000", "20170102095000", "day"),
            [],
            [],
            id="no whole hour",
        ),
        pytest.param(
            [CIA],
            Periods.parse(
                "20161231000000", "20170101000000", "day", zone="America/Chicago"
            ),
            [1, 0],
            [0, 0],
        ),
    ],
)
def test_community_trend(comments, patterns, periods, news, tech):
    rows = collect_sorted(
        trends.community_trend(comments, ["News", "tech"], patterns, periods)
    )
    assert [(name, count) for name, _, count in rows] == [("news", n) for n in news] + [
        ("tech", n) for n in tech
    ]


def test_terms_stack_in_input_order(comments):
    trend = trends.term_trend(comments, ["news"], [FBI, CIA], FOUR_DAYS)
    stacked = trends.stack_series(trend, ["period"], "term_position").filter(
        "period_position = 2"
    )
    segments = collect_sorted(stacked.select("term", "period", "bottom", "top"))
    assert segments == [("cia", "20170102", 1, 2), ("fbi", "20170102", 0, 1)]


def test_pivot_has_one_column_per_period(comments):
    matrix = trends.pivot_series(
        trends.community_trend(comments, None, [CIA], FOUR_DAYS),
        ["subreddit"],
        FOUR_DAYS,
    )
    assert matrix.columns == [
        "subreddit",
        "d20170101",
        "d20170102",
        "d20170103",
        "d20170104",
    ]
    assert collect_sorted(matrix) == [("news", 1, 1, 0, 0), ("tech", 0, 1, 0, 0)]


def test_axes_list_series_in_input_order_and_periods_ascending(spark):
    axes = trends.trend_axes(
        spark,
        ["tech", "news", "tech"],
        Periods.parse("20170101000000", "20170102000000", "week"),
    )
    assert collect_sorted(axes) == [
        ("period", 1, "201652"),
        ("period", 2, "201701"),
        ("series", 1, "tech"),
        ("series", 2, "news"),
    ]


def test_time_spine_contains_hour_boundaries_in_range(spark):
    spine = build_time_spine(spark, TimeRange.parse("20170312013000", "20170312030000"))
    assert collect_sorted(spine) == [
        (at("2017-03-12 02:00"),),
        (at("2017-03-12 03:00"),),
    ]
    assert build_time_spine(
        spark, TimeRange.parse("20170312011000", "20170312015000")
    ).isEmpty()


@pytest.mark.parametrize(
    ("grain", "compat"), [*((grain, False) for grain in GRAINS), ("week", True)]
)
def test_period_keys_match_hourly_spine(spark, grain, compat):
    periods = Periods.parse("20161130233000", "20190101003000", grain, compat)
    spine_keys = [key for (key,) in collect_sorted(periods_in_range(spark, periods))]
    assert spark.range(1).select(periods.keys()).first()[0] == spine_keys


def test_only_compat_mode_limits_periods_to_plausible_years(spark):
    periods_by_mode = (
        Periods.parse("20091231000000", "20100101000000", "day", compat)
        for compat in (False, True)
    )
    assert [
        collect_sorted(periods_in_range(spark, days)) for days in periods_by_mode
    ] == [[("20091231",), ("20100101",)], [("20100101",)]]


def test_stacked_report_writes_axes(spark, comments, tmp_path):
    table_path = str(tmp_path / "comments")
    output = str(tmp_path / "chart")
    append_comments(comments, table_path)
    segments = report_stacked_terms(
        spark, table_path, output, [FBI, CIA], "day", "20170101000000", "20170102000000"
    )
    ticks = (
        segments.select("term_position", "term")
        .union(segments.select("period_position", "period"))
        .distinct()
    )
    assert collect_sorted(
        read_report(spark, f"{output}/axes").drop("axis")
    ) == collect_sorted(ticks)


def test_report_includes_inactive_communities_and_replaces_previous_output(
    spark, comments, tmp_path
):
    table_path = str(tmp_path / "comments")
    output = str(tmp_path / "report")
    append_comments(comments, table_path)
    report_community_trend(
        spark, table_path, output, [CIA], "day", "20170101000000", "20170104000000"
    )
    report_community_trend(
        spark, table_path, output, [CIA], "month", "20171201000000", "20171231000000"
    )
    assert collect_sorted(read_report(spark, output)) == [
        ("news", "201712", 1),
        ("tech", "201712", 0),
    ]


@pytest.mark.parametrize(
    ("patterns", "grain"),
    [([CIA, "%cia%"], "day"), ([], "day"), (CIA, "day"), ([CIA], "year")],
)
def test_invalid_arguments_are_rejected_before_writing(
    spark, awkward_dir, tmp_path, patterns, grain
):
    table_path = str(awkward_dir / "community_comments.parquet")
    with pytest.raises(ValueError):
        report_term_trend(
            spark,
            table_path,
            str(tmp_path),
            patterns,
            grain,
            "20170101000000",
            "20170104000000",
        )
    assert not list(tmp_path.iterdir())
