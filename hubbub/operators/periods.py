"""Reporting periods and zero-filling for periods with no activity."""

import calendar
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    expr,
    posexplode,
    sequence,
    sort_array,
    transform,
)

from hubbub.functions.columns import ColumnOrName
from hubbub.functions.times import (
    VALID_TIME_RANGE,
    TimeRange,
    validate_grain,
    local_time,
    period_key,
    time_literal,
)
from hubbub.operators.skew import repartition_for_explode

_HOUR = timedelta(hours=1)
_DAY = timedelta(days=1)


@dataclass(frozen=True)
class Periods:
    """The hours, days, weeks or months that contain at least one on-the-hour timestamp of a time range.

    The range only selects the periods: each is included in full, even if it extends beyond the
    range. ``compat`` enables the legacy week key. The range and the periods use the local time of
    ``zone``.
    """

    span: TimeRange
    grain: str
    compat: bool = False
    zone: str = "UTC"

    def __post_init__(self) -> None:
        validate_grain(self.grain)

    @classmethod
    def parse(
        cls, start: str, end: str, grain: str, compat: bool = False, zone: str = "UTC"
    ) -> "Periods":
        """Create the periods between two ``yyyyMMddHHmmss`` timestamps, given in either order.

        With ``compat``, the range is clamped to ``VALID_TIME_RANGE`` to match legacy charts.
        """
        span = TimeRange.parse(start, end)
        if compat:
            span = TimeRange(
                max(span.start, VALID_TIME_RANGE.start),
                min(span.end, VALID_TIME_RANGE.end),
            )
        return cls(span, grain, compat, zone)

    def key(self, timestamp: ColumnOrName) -> Column:
        """Return the label of the period containing a UTC timestamp."""
        return period_key(local_time(timestamp, self.zone), self.grain, self.compat)

    def keys(self) -> Column:
        """Return all period labels as an array in ascending order."""
        first, last = _whole_hour_bounds(self.span)
        if first > last:
            return array().cast("array<string>")
        if self._splits_weeks:
            start, step = first.replace(hour=0), "day"
        else:
            start = self._local_coverage().start
            step = self.grain
        starts = sequence(
            time_literal(start), time_literal(last), expr(f"INTERVAL 1 {step}")
        )
        labels = transform(starts, lambda ts: period_key(ts, self.grain, self.compat))
        return sort_array(array_distinct(labels))

    def coverage(self) -> TimeRange:
        """Return a UTC range that fully covers these periods, for scan pruning."""
        local_range = self._local_coverage()
        return (
            local_range
            if self.zone == "UTC"
            else TimeRange(local_range.start - _DAY, local_range.end + _DAY)
        )

    @property
    def _splits_weeks(self) -> bool:
        """Whether the legacy week key is used. It changes on January 1 and groups days from both ends of a year."""
        return self.compat and self.grain == "week"

    def _local_coverage(self) -> TimeRange:
        first_hour, last_hour = _whole_hour_bounds(self.span)
        if self.grain == "hour":
            return TimeRange(first_hour, last_hour + (_HOUR - timedelta.resolution))
        first_day = first_hour.date()
        last_day = last_hour.date()
        if self._splits_weeks:
            first_day = date(first_day.year, 1, 1)
            last_day = date(last_day.year, 12, 31)
        elif self.grain == "week":
            first_day = first_day - first_day.weekday() * _DAY
            last_day = last_day + (6 - last_day.weekday()) * _DAY
        elif self.grain == "month":
            first_day = first_day.replace(day=1)
            last_day = last_day.replace(
                day=calendar.monthrange(last_day.year, last_day.month)[1]
            )
        return TimeRange.of_days(first_day, last_day)


def build_time_spine(spark: SparkSession, span: TimeRange) -> DataFrame:
    """Build an hourly time spine with one ``base`` row per on-the-hour timestamp in the range."""
    first, last = _whole_hour_bounds(span)
    hours = spark.range((last - first) // _HOUR + 1)
    return hours.select(
        (time_literal(first) + expr("INTERVAL 1 HOUR * id")).alias("base")
    )


def periods_in_range(spark: SparkSession, periods: Periods) -> DataFrame:
    """Return one row per distinct ``period`` label."""
    label = period_key("base", periods.grain, periods.compat)
    return (
        build_time_spine(spark, periods.span).select(label.alias("period")).distinct()
    )


def zero_fill(counts: DataFrame, periods: Periods, series: DataFrame) -> DataFrame:
    """Return one row per series and period, filling missing counts with zero.

    ``counts`` must contain the columns of ``series``, a ``period`` column and the measures. Periods are
    exploded per series and numbered from 1 in ``period_position``.
    """
    spine = repartition_for_explode(series).select(
        "*", posexplode(periods.keys()).alias("period_position", "period")
    )
    spine = spine.withColumn("period_position", col("period_position") + 1)
    join_keys = [*series.columns, "period"]
    measures = [name for name in counts.columns if name not in join_keys]
    return spine.join(counts, join_keys, "left").fillna(0, subset=measures)


def _whole_hour_bounds(span: TimeRange) -> tuple[datetime, datetime]:
    """Return the first and last on-the-hour timestamps in the range. If there are none, first > last."""
    first, last = (
        bound.replace(minute=0, second=0, microsecond=0)
        for bound in (span.start, span.end)
    )
    return (first if first == span.start else first + _HOUR), last
