"""DuckDB SQL reference queries for :mod:`hubbub.plans.authors`."""

from hubbub.plans.loads_sql import RETAINED_LISTINGS, LOAD_AUTHOR_HISTORY
from hubbub.plans.shared_sql import (
    DAYS,
    DEDUPLICATED_COMMENTS,
    VALID_TIMESTAMP,
    POSTING_TIMES,
    REGISTERED,
    schedule,
    seconds_between_sql,
)

_REGISTERED_COMMENTS = (
    f"(FROM community_comments WHERE lower(subreddit) IN {REGISTERED})"
)


def _activity(history: str) -> str:
    return f"""(
    SELECT lower(author) AS author, id, min(lower(subreddit)) AS subreddit, min(created_utc) AS created_utc, source
    FROM (
        SELECT author, id, subreddit, created_utc, 'history' AS source FROM {history}
        UNION ALL
        SELECT author, id, subreddit, created_utc, 'community' FROM {_REGISTERED_COMMENTS} shared
        ANTI JOIN {history} own ON own.id = shared.id AND lower(own.author) = lower(shared.author)
    ) WHERE lower(author) <> 'none' GROUP BY ALL
)"""


def _community_counts(history: str) -> str:
    return f"""(
    SELECT author, subreddit, count(*) AS post_count
    FROM (
        SELECT lower(author) AS author, id, min(lower(subreddit)) AS subreddit
        FROM {history} WHERE lower(author) <> 'none' GROUP BY ALL
    ) GROUP BY ALL
)"""


AUTHOR_ACTIVITY = f"SELECT * FROM {_activity('user_comments')}"

USER_SCHEDULE = schedule(_activity("user_comments"), "author")

_COMPAT_ACTIVITY = f"""(
    SELECT lower(author) AS author, CASE WHEN {VALID_TIMESTAMP} THEN created_utc END AS created_utc
    FROM (
        SELECT author, created_utc FROM user_comments
        UNION ALL
        SELECT author, created_utc FROM {_REGISTERED_COMMENTS} shared
        ANTI JOIN user_comments own ON own.id = shared.id AND own.author = lower(shared.author)
    ) WHERE lower(author) <> 'none'
)"""
USER_SCHEDULE_COMPAT = schedule(
    _COMPAT_ACTIVITY, "author", DAYS.replace("5Fri", "5Fru")
)

USER_SCHEDULE_BY_SOURCE = schedule(
    f"""(
    SELECT author, unnest([source, 'total']) AS source, created_utc,
           unnest([CASE WHEN activity.source = 'community' THEN subreddit END, NULL]) AS subreddit
    FROM {_activity("user_comments")} activity
)""",
    "author, source, subreddit",
)

USER_BREAKDOWN = f"""
SELECT author, subreddit, post_count, (sum(post_count) OVER (PARTITION BY author))::BIGINT AS total,
       post_count / total AS share,
       printf('%4.1f%%', round_even(post_count * 1000 / total, 0) / 10) AS percent_label,
       row_number() OVER (PARTITION BY author ORDER BY post_count DESC, subreddit NULLS LAST)::INT AS rank
FROM {_community_counts("user_comments")}
"""

USER_STATS = f"""
WITH updated AS (FROM user_comments UNION ALL BY NAME {LOAD_AUTHOR_HISTORY}),
homes AS (
    SELECT author, sum(post_count)::BIGINT AS total,
           first(subreddit ORDER BY post_count DESC, subreddit) FILTER (subreddit IS NOT NULL) AS top_subreddit,
           max(post_count) FILTER (subreddit IS NOT NULL) AS top_count
    FROM {_community_counts("updated")} GROUP BY ALL
), weeks AS (
    SELECT author, list(dayofweek(created_utc) * 24 + hour(created_utc)) AS slots
    FROM {_activity("updated")} GROUP BY ALL
)
SELECT author, coalesce(total, 0) AS total, top_subreddit, coalesce(top_count, 0) AS top_count,
       [coalesce(len([1 FOR slot IN slots IF slot = wanted]), 0) FOR wanted IN range(168)] AS schedule
FROM (SELECT DISTINCT lower(author) AS author FROM {RETAINED_LISTINGS} WHERE lower(author) <> 'none')
LEFT JOIN homes USING (author) LEFT JOIN weeks USING (author)
"""

AUTHOR_ACTIVITY_SPAN = """
SELECT lower(author) AS author, max(created_utc) AS newest, min(created_utc) AS oldest, count(DISTINCT id) AS total
FROM user_comments WHERE lower(author) <> 'none' GROUP BY 1
"""

AUTHOR_POSTING_RATE = f"""
SELECT author, sum(size)::BIGINT AS comments, count(DISTINCT left(hour, 8)) AS active_days, count(*) AS active_hours,
       comments / active_days AS per_active_day, first(hour ORDER BY size DESC, hour) AS peak_hour,
       max(size) AS peak_comments
FROM (SELECT author, strftime(created_utc, '%Y%m%d%H') AS hour, count(*) AS size FROM {POSTING_TIMES} GROUP BY ALL)
GROUP BY author
"""

_POSTING_GAPS = f"""(
    SELECT *, lag(created_utc) OVER (PARTITION BY author ORDER BY created_utc, id) AS previous,
           {seconds_between_sql("previous", "created_utc")} AS pause
    FROM {POSTING_TIMES}
)"""

AUTHOR_LONGEST_GAP = f"""
SELECT author, first(previous ORDER BY pause DESC, previous) AS gap_start,
       first(created_utc ORDER BY pause DESC, previous) AS gap_end,
       max(pause) AS longest_seconds, median(pause) AS median_seconds
FROM {_POSTING_GAPS} WHERE previous IS NOT NULL GROUP BY author
"""

AUTHOR_SESSIONS = f"""
SELECT author, session_no, min(created_utc) AS started, max(created_utc) AS ended, count(*) AS comments
FROM (
    SELECT *, (count(*) FILTER (pause IS NULL OR pause > 1800)
               OVER (PARTITION BY author ORDER BY created_utc, id))::INT AS session_no
    FROM {_POSTING_GAPS}
) GROUP BY ALL
"""

AUTHOR_USAGE_TIMELINE = f"""
WITH dated AS (SELECT author, id, date_trunc('month', created_utc)::TIMESTAMP AS month FROM {POSTING_TIMES}),
months AS (
    SELECT author, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month FROM dated GROUP BY author
)
SELECT author, strftime(month, '%Y%m') AS period, count(id) AS comments,
       (sum(count(id)) OVER (PARTITION BY author ORDER BY month))::BIGINT AS running_total
FROM months LEFT JOIN dated USING (author, month) GROUP BY author, month
"""

AUTHOR_FLAIR_HISTORY = f"""
WITH worn AS (
    SELECT author, subreddit, created_utc, id, coalesce(author_flair_text, '') AS flair,
           flair IS DISTINCT FROM lag(flair) OVER (PARTITION BY author, subreddit ORDER BY created_utc, id) AS changed
    FROM {DEDUPLICATED_COMMENTS} WHERE author IS NOT NULL AND created_utc IS NOT NULL
), numbered AS (
    SELECT *, (count(*) FILTER (changed) OVER (PARTITION BY author, subreddit ORDER BY created_utc, id))::INT AS version
    FROM worn
)
SELECT author, subreddit, version, flair, min(created_utc) AS valid_from,
       lead(min(created_utc)) OVER (PARTITION BY author, subreddit ORDER BY version) AS valid_to, count(*) AS comments
FROM numbered GROUP BY author, subreddit, version, flair
"""
