"""Command-line interface: exposes each job and plan as a subcommand, with its parameters as options."""

import argparse
import dataclasses
import inspect
import json
import logging
from collections.abc import Callable, Iterable, Sequence
from types import UnionType
from typing import get_args, get_origin

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from hubbub.functions.patterns import Search
from hubbub.jobs import (
    archive,
    backfill,
    exports,
    loads,
    maintenance,
    merges,
    profiles,
    trends,
    tweets,
)
from hubbub.jobs.comment_loader import Append
from hubbub.plans.catalog import PLANS
from hubbub.session import build_session
from hubbub.sources.jdbc import Database
from hubbub.sources.landed import unreadable_lines
from hubbub.sources.versions import write_report
from hubbub.streaming import ingest, intake, monitors, tallies
from hubbub.streaming.feed import Feed

JOBS = (
    backfill.backfill_comments,
    backfill.backfill_summary,
    archive.backfill_from_archive,
    tweets.load_timelines,
    loads.load_submissions,
    loads.load_author_history,
    loads.screen_comments,
    unreadable_lines,
    trends.report_community_trend,
    trends.report_term_trend,
    trends.report_stacked_terms,
    trends.report_stacked_communities,
    trends.report_search_trend,
    profiles.report_user_schedule,
    profiles.report_schedules_by_source,
    profiles.report_user_breakdown,
    profiles.user_stats,
    profiles.build_author_activity,
    exports.export_timeline,
    exports.export_to_database,
    exports.import_from_database,
    exports.import_registered_communities,
    maintenance.register_communities,
    maintenance.consolidate_community_tables,
    maintenance.compact_comments,
    merges.build_submission_votes,
    merges.upsert_submission_votes,
    merges.build_comment_texts,
    merges.merge_comment_edits,
    merges.build_daily_counts,
    merges.refresh_daily_counts,
    ingest.ingest_stream,
    ingest.ingest_unattended,
    tallies.track_volume,
    tallies.track_topics,
    tallies.track_schedules,
    monitors.flag_hot_threads,
    monitors.detect_bursts,
    monitors.pair_replies,
    monitors.monitor_feed,
    intake.close_feed,
    intake.late_deliveries,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one subcommand and show the first rows of its result."""
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("hubbub").setLevel(logging.INFO)
    spark = build_session(args.master, dict(args.conf))
    try:
        result = args.function(
            spark, **_build_call_arguments(args.function, vars(args))
        )
    except (ValueError, AnalysisException) as exc:
        parser.error(str(exc))
    if isinstance(result, DataFrame):
        (write_report(result, args.save) if args.save else result).show(args.rows)
    elif result and any(query.isActive for query in result):
        spark.streams.awaitAnyTermination()


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for ``hubbub <job> ...`` and ``hubbub plan <name> ...``."""
    parser = argparse.ArgumentParser(
        prog="hubbub", description="Load and analyze forum and microblog activity."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--conf",
        type=_setting,
        action="append",
        default=[],
        help="a Spark setting, as KEY=VALUE",
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="how many rows of the result to show"
    )
    parser.add_argument(
        "--save", metavar="FOLDER", help="also publish the result there as Parquet"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job in JOBS:
        _add_subcommand(subparsers, job)
    plan_parser = subparsers.add_parser(
        "plan", help="Run a named report over a data folder."
    )
    plan_subparsers = plan_parser.add_subparsers(required=True, metavar="NAME")
    for plan in PLANS.values():
        _add_subcommand(plan_subparsers, plan)
    return parser


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("expected KEY=VALUE")
    return key, value


def _add_subcommand(subparsers, function: Callable) -> None:
    description = inspect.getdoc(function).replace("``", "")
    summary = description.splitlines()[0].replace("%", "%%")
    subparser = subparsers.add_parser(
        function.__name__.replace("_", "-"), help=summary, description=description
    )
    subparser.set_defaults(function=function)
    for parameter in _get_cli_parameters(function):
        option_params = (
            inspect.signature(Feed).parameters.values()
            if parameter.annotation is Feed
            else [parameter]
        )
        for param in option_params:
            subparser.add_argument(
                f"--{param.name.replace('_', '-')}", **_build_option_kwargs(param)
            )


def _get_cli_parameters(function: Callable) -> list[inspect.Parameter]:
    """Return the parameters to expose as options. Database connections come from settings, never from CLI options."""
    _, *parameters = inspect.signature(function).parameters.values()
    return [
        param
        for param in parameters
        if param.annotation != Append and Database not in get_args(param.annotation)
    ]


def _build_option_kwargs(parameter: inspect.Parameter) -> dict:
    required = parameter.default is parameter.empty
    kwargs = (
        {"required": True}
        if required
        else {"default": parameter.default, "help": "default: %(default)s"}
    )
    param_type = parameter.annotation
    if param_type == Search:
        return kwargs | {"type": json.loads, "metavar": "JSON"}
    if isinstance(param_type, UnionType):
        param_type = get_args(param_type)[0]
    if param_type is bool:
        return kwargs | {"action": argparse.BooleanOptionalAction}
    if get_origin(param_type) in (Sequence, Iterable):
        return kwargs | {"nargs": "+"}
    return kwargs | {"type": param_type}


def _build_call_arguments(function: Callable, parsed_args: dict) -> dict:
    def resolve_argument(parameter: inspect.Parameter) -> object:
        if parameter.annotation is Feed:
            return Feed(
                **{
                    field.name: parsed_args[field.name]
                    for field in dataclasses.fields(Feed)
                }
            )
        return parsed_args[parameter.name]

    return {
        parameter.name: resolve_argument(parameter)
        for parameter in _get_cli_parameters(function)
    }
