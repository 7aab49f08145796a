"""DuckDB SQL that reproduces the final results of :mod:`hubbub.plans.live` by processing the feed as one batch."""

from hubbub.plans.shared_sql import (
    COMMENT_COLUMNS,
    INVALID_COMMENT,
    VALID_TIMESTAMP,
    normalize_comments_sql,
    loaded,
    mentions,
    seconds_between_sql,
)

_FEED = normalize_comments_sql("comment_feed")
_FEED_WITH_LOAD_STATUS = loaded(
    _FEED, "community_comments", "arrived_at, delivery_id", INVALID_COMMENT
)
_DEDUPLICATED_FEED = f"""(
    FROM {_FEED} WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrived_at, delivery_id) = 1
)"""

INGEST_COMMENT_STREAM = (
    f"SELECT {COMMENT_COLUMNS} FROM {_FEED_WITH_LOAD_STATUS} WHERE status = 'inserted'"
)

STREAM_LOAD_COUNTS = f"""
SELECT subreddit, count(*) FILTER (status = 'inserted') AS logged, count(*) FILTER (status = 'skipped') AS skipped,
       count(*) FILTER (status = 'failed') AS failed, max(arrived_at) AS last_arrival
FROM {_FEED_WITH_LOAD_STATUS} GROUP BY subreddit
"""

STREAM_TOPIC_TREND = f"""
SELECT topic, subreddit, strftime(created_utc, '%Y%m%d%H') AS period, count(DISTINCT id) AS count
FROM {_DEDUPLICATED_FEED} JOIN watch_terms ON {mentions("body")} WHERE {VALID_TIMESTAMP} GROUP BY ALL
"""

STREAM_AUTHOR_SCHEDULE = f"""
SELECT author, dayofweek(created_utc)::INT AS dow, hour(created_utc)::INT AS hour, count(*) AS comments,
       count(*) FILTER (is_new) AS from_feed
FROM (
    SELECT lower(replace(author, chr(0), '')) AS author, min(created_utc) AS created_utc, false AS is_new
    FROM community_comments GROUP BY 1, id
    UNION ALL
    SELECT lower(author), created_utc, true FROM {_DEDUPLICATED_FEED} ANTI JOIN community_comments USING (id)
) WHERE author <> 'none' AND {VALID_TIMESTAMP} GROUP BY ALL
"""

STREAM_COMMENT_VOLUME = f"""
SELECT subreddit, strftime(created_utc, '%Y%m%d%H') AS period, count(DISTINCT id) AS count
FROM {_FEED} WHERE id IS NOT NULL AND {VALID_TIMESTAMP} GROUP BY ALL
"""

STREAM_HOT_THREADS = f"""
SELECT link_id, window_start, count(*) AS comments, title
FROM (
    SELECT link_id, time_bucket(INTERVAL 15 MINUTE, arrived_at) - unnest(range(4)) * INTERVAL 15 MINUTE AS window_start
    FROM {_DEDUPLICATED_FEED} WHERE link_id IS NOT NULL
) LEFT JOIN (SELECT name AS link_id, max(title) AS title FROM submissions GROUP BY 1) USING (link_id)
GROUP BY ALL HAVING count(*) >= 5
"""

STREAM_POSTING_BURSTS = f"""
WITH steps AS (
    SELECT lower(author) AS author, arrived_at, link_id,
           lag(arrived_at) OVER (PARTITION BY lower(author) ORDER BY arrived_at) AS previous
    FROM {_DEDUPLICATED_FEED} WHERE lower(author) <> 'none'
), numbered AS (
    SELECT *, count(*) FILTER ({seconds_between_sql("previous", "arrived_at")} > 600)
              OVER (PARTITION BY author ORDER BY arrived_at) AS burst
    FROM steps
)
SELECT author, min(arrived_at) AS started, max(arrived_at) AS ended, count(*) AS comments,
       count(DISTINCT link_id) AS threads
FROM numbered GROUP BY author, burst HAVING count(*) >= 3
"""

STREAM_REPLY_PAIRS = f"""
WITH counted AS {_DEDUPLICATED_FEED}
SELECT reply.id, parent.id AS parent_comment, reply.author, parent.author AS parent_author,
       {seconds_between_sql("parent.created_utc", "reply.created_utc")} AS delay_seconds
FROM counted reply JOIN counted parent ON reply.parent_id = 't1_' || parent.id AND reply.id <> parent.id
WHERE abs({seconds_between_sql("parent.arrived_at", "reply.arrived_at")}) <= 86400
"""

STREAM_FEED_HEALTH = f"""
SELECT date_trunc('hour', arrived_at) AS hour_start, count(*) AS deliveries,
       count(id) FILTER ({seconds_between_sql("previous", "arrived_at")} <= 3600) AS replays,
       count(*) FILTER ({seconds_between_sql("created_utc", "arrived_at")} > 3600) AS late,
       max({seconds_between_sql("created_utc", "arrived_at")}) AS max_lag_seconds
FROM (SELECT *, lag(arrived_at) OVER (PARTITION BY id ORDER BY arrived_at, delivery_id) AS previous FROM {_FEED})
GROUP BY 1
"""
