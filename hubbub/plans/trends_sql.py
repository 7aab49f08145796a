"""DuckDB SQL equivalents of the plans in :mod:`hubbub.plans.trends`."""

from hubbub.plans.shared_sql import COMMUNITIES, REGISTERED

_ZORVATH_TERM = "('zorvath', '% zorvath %')"


def _build_trend_sql(
    terms: str,
    period_format: str,
    first_hour: str,
    last_hour: str,
    communities: str = COMMUNITIES,
    clock: str = "created_utc",
) -> str:
    """Build SQL for zero-filled ``(term, pattern)`` match counts per period, from ``first_hour`` to ``last_hour``."""
    return f"""(
    WITH terms(term, pattern) AS (VALUES {terms}),
    periods AS (
        SELECT DISTINCT strftime(base, '{period_format}') AS period
        FROM generate_series(TIMESTAMP '{first_hour}', TIMESTAMP '{last_hour}', INTERVAL 1 HOUR) hours(base)
    ),
    hits AS (
        SELECT lower(subreddit) AS subreddit, term, strftime({clock}, '{period_format}') AS period, id
        FROM community_comments JOIN terms ON lower(body) LIKE pattern
    )
    SELECT subreddit, term, period, count(DISTINCT id) AS count
    FROM (SELECT DISTINCT subreddit, term, period FROM {communities}, terms, periods)
    LEFT JOIN hits USING (subreddit, term, period) GROUP BY ALL
)"""


COMMUNITY_TREND_WEEKLY = "SELECT subreddit, period, count FROM " + _build_trend_sql(
    _ZORVATH_TERM, "%G%V", "2017-01-01 00:00:00", "2017-11-30 23:00:00"
)

COMMUNITY_TREND_WEEKLY_COMPAT = (
    "SELECT subreddit, period, count FROM "
    + _build_trend_sql(
        _ZORVATH_TERM, "%Y%V", "2017-01-01 00:00:00", "2017-11-30 23:00:00"
    )
)

COMMUNITY_TREND_DAILY = "SELECT subreddit, period, count FROM " + _build_trend_sql(
    "('any', '% zorvath %'), ('any', '%quenlo%'), ('any', '%plenth accord%')",
    "%Y%m%d",
    "2017-01-01 10:00:00",
    "2017-12-31 12:00:00",
    REGISTERED,
)

COMMUNITY_TREND_HOURLY = "SELECT subreddit, period, count FROM " + _build_trend_sql(
    "('zorvath', '%zorvath%')", "%Y%m%d%H", "2017-03-01 10:00:00", "2017-03-31 23:00:00"
)

COMMUNITY_TREND_LOCAL_DAYS = "SELECT subreddit, period, count FROM " + _build_trend_sql(
    _ZORVATH_TERM,
    "%Y%m%d",
    "2017-01-01 00:00:00",
    "2017-12-31 23:00:00",
    clock="timezone('America/Chicago', timezone('UTC', created_utc))",
)

TERM_TREND_DAILY = "SELECT subreddit, term, period, count FROM " + _build_trend_sql(
    """('zorvath', '% zorvath %'), ('quenlo', '%quenlo%'), ('odrevan', '% o''drevan %'),
       ('glim_9', '%glim_9%'), ('DASKEL', '% DASKEL %')""",
    "%Y%m%d",
    "2017-01-01 00:00:00",
    "2017-12-31 23:00:00",
)

TERM_TREND_HOURLY = "SELECT term, period, count FROM " + _build_trend_sql(
    "('zorvath', '% zorvath %'), ('brimtax', '% brimtax %'), ('névrula', '%névrula%')",
    "%Y%m%d%H",
    "2017-01-01 00:00:00",
    "2017-12-31 23:00:00",
    "(SELECT 'velmarnews' AS subreddit)",
)

_WEEK_COLUMNS = ", ".join(
    f"max(count) FILTER (period = '{week}') AS w{week}"
    for week in range(201701, 201753)
)
_ANY_TERM_TREND = _build_trend_sql(
    "('any', '% zorvath %'), ('any', '% quenlo %')",
    "%G%V",
    "2017-01-02 00:00:00",
    "2017-12-31 23:00:00",
)
TREND_MATRIX = (
    f"SELECT subreddit, {_WEEK_COLUMNS} FROM {_ANY_TERM_TREND} GROUP BY subreddit"
)

_FOUR_TERM_TREND = _build_trend_sql(
    "('zorvath', '% zorvath %'), ('quenlo', '% quenlo %'), ('brimtax', '% brimtax %'), ('ulvane', '% ulvane %')",
    "%G%V",
    "2017-01-02 00:00:00",
    "2017-12-31 23:00:00",
)
STACKED_TERM_TREND = f"""
WITH placed AS (
    SELECT subreddit, term, period, list_position(['zorvath', 'quenlo', 'brimtax', 'ulvane'], term) AS term_position,
           period::INT - 201700 AS period_position, count
    FROM {_FOUR_TERM_TREND}
)
SELECT *, (sum(count) OVER bar - count)::BIGINT AS bottom, (sum(count) OVER bar)::BIGINT AS top
FROM placed WINDOW bar AS (PARTITION BY subreddit, period ORDER BY term_position)
"""

_STACKED_COMMUNITIES = f"(FROM {REGISTERED} UNION SELECT 'velmarnews')"
STACKED_COMMUNITY_TREND = f"""
SELECT subreddit, period, (row_number() OVER bar)::INT AS subreddit_position,
       (dense_rank() OVER (ORDER BY period))::INT AS period_position, count,
       (sum(count) OVER bar - count)::BIGINT AS bottom, (sum(count) OVER bar)::BIGINT AS top
FROM {_build_trend_sql(_ZORVATH_TERM, "%G%V", "2017-01-01 00:00:00", "2017-11-30 23:00:00", _STACKED_COMMUNITIES)}
WINDOW bar AS (PARTITION BY period ORDER BY subreddit <> 'velmarnews', subreddit DESC)
"""

BOOLEAN_TREND_MONTHLY = f"""
WITH hits AS (
    SELECT lower(subreddit) AS subreddit, strftime(created_utc, '%Y%m') AS period, id,
           nullif(lower(author), 'none') AS author
    FROM community_comments
    WHERE lower(body) LIKE '%zorvath%' AND (lower(body) LIKE '%quenlo%' OR lower(body) LIKE '%brimtax%')
      AND lower(body) NOT LIKE '%edit:%'
)
SELECT subreddit, period, count(DISTINCT id) AS count, count(DISTINCT author) AS authors
FROM (SELECT subreddit, unnest(range(201701, 201713))::VARCHAR AS period FROM {COMMUNITIES})
LEFT JOIN hits USING (subreddit, period) GROUP BY ALL
"""
