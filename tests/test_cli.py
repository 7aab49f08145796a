"""Tests for the command-line interface."""

import pytest

from hubbub.cli import JOBS, build_parser, main
from hubbub.plans.catalog import PLANS
from hubbub.sources import schemas
from hubbub.sources.versions import read_report
from tests.builders import at, write_rows
from tests.comparison import collect_sorted
from tests.small_forum import COMMENTS

JANUARY_ARGS = [
    "--grain",
    "month",
    "--start",
    "20170101000000",
    "--end",
    "20170131000000",
]


@pytest.fixture
def paths(spark, tmp_path) -> list[str]:
    comments_path = write_rows(
        tmp_path / "community_comments.parquet", schemas.COMMENTS, COMMENTS
    )
    return ["--comments", comments_path, "--output", str(tmp_path / "report")]


def test_every_command_has_help(capsys):
    parser = build_parser()
    for command in [
        *([job.__name__] for job in JOBS),
        *(["plan", name] for name in PLANS),
        ["plan"],
        [],
    ]:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([*(arg.replace("_", "-") for arg in command), "--help"])
        assert "usage: hubbub" in capsys.readouterr().out


def test_job_accepts_list_and_search_arguments(spark, paths, tmp_path, capsys):
    search = '{"and": ["%cia%", {"not": "%fbi%"}]}'
    main(
        [
            "report-search-trend",
            *paths,
            *JANUARY_ARGS,
            "--search",
            search,
            "--communities",
            "News",
            "pics",
        ]
    )
    assert collect_sorted(read_report(spark, str(tmp_path / "report"))) == [
        ("news", "201701", 2, 2),
        ("pics", "201701", 0, 0),
    ]
    assert "201701" in capsys.readouterr().out


def test_invalid_arguments_exit_with_error_message(paths, capsys):
    with pytest.raises(SystemExit, match="2"):
        main(
            [
                "report-term-trend",
                *paths,
                *JANUARY_ARGS,
                "--patterns",
                "%cia%",
                "% cia %",
            ]
        )
    assert "share the labels ['cia']" in capsys.readouterr().err


def test_save_option_writes_plan_output(spark, paths, tmp_path):
    main(
        [
            "--save",
            str(tmp_path / "saved"),
            "plan",
            "latest-comment-ids",
            "--data-dir",
            str(tmp_path),
            "--count",
            "1",
        ]
    )
    assert collect_sorted(read_report(spark, str(tmp_path / "saved")).select("id")) == [
        ("a5",),
        ("b1",),
    ]


def test_streaming_job_accepts_feed_options(spark, tmp_path):
    row = {
        "delivery_id": 1,
        "arrived_at": at("2018-01-01"),
        "id": "a",
        "subreddit": "news",
    }
    write_rows(tmp_path / "landing", schemas.COMMENT_FEED, [row])
    path_options = ("landing", "checkpoint", "target", "quarantine")
    main(["ingest-stream", *(f"--{name}={tmp_path / name}" for name in path_options)])
    assert spark.read.parquet(str(tmp_path / "target")).count() == 1
