"""DuckDB SQL equivalents of the plans in :mod:`hubbub.plans.upkeep`."""

from hubbub.plans.shared_sql import (
    COMMENT_COLUMNS,
    COMMUNITIES,
    VALID_TIMESTAMP,
    REGISTERED,
    normalize_rows_sql,
)

REGISTER_COMMUNITIES = f"""
SELECT subreddit, subreddit NOT IN {REGISTERED} AS added FROM ({REGISTERED} UNION {COMMUNITIES})
"""

_TIEBREAK_ORDER = ", ".join(
    f"{name.strip()} DESC NULLS LAST" for name in COMMENT_COLUMNS.split(",")
)
COMPACT_COMMENTS = f"""
SELECT *, count(*) OVER (PARTITION BY id) AS copies FROM community_comments
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY coalesce(author <> 'None', false) DESC, coalesce(edited, false) DESC, {_TIEBREAK_ORDER}
) = 1
"""

UPSERT_SUBMISSION_VOTES = """
WITH stored AS (
    FROM submissions QUALIFY row_number() OVER (
        PARTITION BY id
        ORDER BY num_comments DESC NULLS LAST, score DESC NULLS LAST, ups DESC NULLS LAST, downs DESC NULLS LAST
    ) = 1
), fetched AS (
    FROM submission_results WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY result_id DESC) = 1
), merged AS (
    SELECT id, coalesce(fetched.score, stored.score) AS score, coalesce(fetched.ups, stored.ups) AS ups,
           coalesce(fetched.downs, stored.downs) AS downs,
           coalesce(fetched.num_comments, stored.num_comments) AS num_comments
    FROM stored FULL JOIN fetched USING (id)
), unchanged AS (FROM merged INTERSECT SELECT id, score, ups, downs, num_comments FROM stored)
SELECT *, CASE WHEN id IN (SELECT id FROM unchanged) THEN 'kept' WHEN id IN (SELECT id FROM stored) THEN 'updated'
               ELSE 'inserted' END AS action
FROM merged
"""

MERGE_COMMENT_EDITS = """
WITH stored AS (
    SELECT id, coalesce(max(body) FILTER (edited), max(body)) AS old, true AS present
    FROM community_comments GROUP BY id
), changes AS (
    SELECT id, replace(last(body ORDER BY arrived_at, delivery_id), chr(0), '') AS text
    FROM comment_feed WHERE id IS NOT NULL AND body IS NOT NULL GROUP BY id
)
SELECT id, CASE WHEN text IN ('[deleted]', '[removed]') THEN 'deleted' WHEN present IS NULL THEN 'inserted'
                WHEN text IS DISTINCT FROM old THEN 'updated' ELSE 'kept' END AS action,
       CASE WHEN action <> 'deleted' THEN text END AS body
FROM changes LEFT JOIN stored USING (id)
"""

REFRESH_DAILY_COUNTS = f"""
SELECT lower(subreddit) AS subreddit, created_utc::DATE AS day, count(DISTINCT id) AS comments,
       count(DISTINCT id) FILTER (lower(body) LIKE '% zorvath %') AS mentions, bool_or(from_feed) AS refreshed
FROM (
    SELECT subreddit, created_utc, id, body, false AS from_feed FROM community_comments
    UNION ALL
    SELECT subreddit, created_utc, id, body, true
    FROM {normalize_rows_sql("comment_feed", "body")} ANTI JOIN community_comments USING (id) WHERE id IS NOT NULL
) WHERE {VALID_TIMESTAMP} GROUP BY 1, 2
"""

COLLECTION_GAPS = f"""
WITH hourly AS (
    SELECT lower(subreddit) AS subreddit, date_trunc('hour', created_utc) AS hour, id
    FROM community_comments WHERE {VALID_TIMESTAMP}
), totals AS (
    SELECT subreddit, count(DISTINCT id) AS ids, date_diff('hour', min(hour), max(hour)) + 1 AS span
    FROM hourly GROUP BY subreddit
), steps AS (
    SELECT subreddit, hour + INTERVAL 1 HOUR AS gap_start,
           lead(hour) OVER (PARTITION BY subreddit ORDER BY hour) AS gap_end
    FROM (SELECT DISTINCT subreddit, hour FROM hourly)
)
SELECT subreddit, gap_start, gap_end, date_diff('hour', gap_start, gap_end) AS hours,
       hours * ids / span AS expected_comments
FROM steps JOIN totals USING (subreddit) WHERE hours >= 6
"""

THREAD_COVERAGE = """
WITH threads AS (
    SELECT name AS link_id, max(num_comments)::BIGINT AS reported, true AS listed
    FROM submissions WHERE name IS NOT NULL GROUP BY 1
), counts AS (SELECT link_id, count(DISTINCT id) AS ids FROM community_comments WHERE link_id IS NOT NULL GROUP BY 1)
SELECT link_id, reported, coalesce(ids, 0) AS stored,
       CASE WHEN reported IS NOT NULL THEN greatest(reported - stored, 0) END AS missing,
       CASE WHEN listed IS NULL THEN 'no_submission' WHEN reported IS NULL THEN 'unknown'
            WHEN missing = 0 THEN 'complete' WHEN stored = 0 THEN 'empty' ELSE 'partial' END AS status
FROM threads FULL JOIN counts USING (link_id)
"""

COMMENT_INTEGRITY_AUDIT = f"""
WITH per_id AS (
    SELECT lower(subreddit) AS subreddit, id, count(*) AS copies,
           count(DISTINCT (author, created_utc, body)) AS variants,
           bool_or(starts_with(parent_id, 't1_')
                   AND parent_id[4:] NOT IN (SELECT id FROM community_comments)) AS orphan,
           count(*) FILTER (created_utc IS NULL) AS untimed, count(*) FILTER (NOT {VALID_TIMESTAMP}) AS odd
    FROM community_comments GROUP BY 1, 2
)
SELECT subreddit, sum(copies)::BIGINT AS row_count, count(*) AS ids, count(*) FILTER (copies > 1) AS repeated_ids,
       count(*) FILTER (variants > 1) AS conflicting_ids, count(*) FILTER (orphan) AS orphan_ids,
       sum(untimed)::BIGINT AS null_times, sum(odd)::BIGINT AS odd_times
FROM per_id GROUP BY subreddit
"""

MISSING_PARENT_COMMENTS = """
SELECT parent_id[4:] AS id, min(lower(subreddit)) AS subreddit, min(link_id) AS link_id,
       count(DISTINCT reply.id) AS replies, min(created_utc) AS first_reply
FROM community_comments reply
WHERE starts_with(parent_id, 't1_') AND parent_id NOT IN (SELECT 't1_' || id FROM community_comments)
GROUP BY parent_id
"""

COLLECTOR_RECALL = f"""
SELECT subreddit, coalesce(strftime(created_utc, '%Y%m'), 'unknown') AS month, count(*) AS listed,
       count(*) FILTER (is_stored) AS caught, caught / listed AS recall
FROM (
    SELECT id IN (SELECT id FROM community_comments) AS is_stored, min(lower(subreddit)) AS subreddit,
           min(created_utc) AS created_utc
    FROM user_comments GROUP BY id
) WHERE subreddit IN {REGISTERED} GROUP BY 1, 2
"""
