"""DuckDB SQL equivalents of the plans in :mod:`hubbub.plans.loads`."""

from hubbub.plans.discussions_sql import THREAD_NODES
from hubbub.plans.shared_sql import (
    COMMENT_COLUMNS,
    IN_2017,
    INVALID_COMMENT,
    normalize_rows_sql,
    normalize_comments_sql,
    epoch_to_timestamp_sql,
    invalid_row_predicate,
    loaded,
)

_THREAD_COMMENTS = normalize_comments_sql(f"""(
    SELECT fetch_id, position, {epoch_to_timestamp_sql("opened")} AS opened, node ->> 'id' AS id, community AS subreddit,
           node ->> 'parent_id' AS parent_id, node ->> 'link_id' AS link_id, node ->> 'author' AS author,
           try_cast(node ->> 'created' AS DOUBLE) AS created, try_cast(node ->> 'created_utc' AS DOUBLE) AS created_utc,
           node ->> 'author_flair_text' AS author_flair_text,
           node ->> 'author_flair_css_class' AS author_flair_css_class,
           node ->> 'edited' AS edited, node ->> 'body' AS body
    FROM {THREAD_NODES}
)""")
_THREADS_OF_2017 = (
    f"(FROM {_THREAD_COMMENTS} WHERE {IN_2017.replace('created_utc', 'opened')})"
)

BACKFILL_COMMENTS = f"""
SELECT {COMMENT_COLUMNS}
FROM {loaded(_THREADS_OF_2017, "community_comments", "fetch_id, position", INVALID_COMMENT)} WHERE status = 'inserted'
"""

BACKFILL_RESUME_SUMMARY = f"""
WITH incoming AS {_THREAD_COMMENTS},
first_run AS {loaded("incoming", "community_comments", "fetch_id, position", INVALID_COMMENT)},
grown AS (SELECT id FROM community_comments UNION SELECT id FROM first_run WHERE status = 'inserted'),
second_run AS {loaded("incoming", "grown", "fetch_id, position", INVALID_COMMENT)}
SELECT run, subreddit, count(*) FILTER (status = 'inserted') AS inserted,
       count(*) FILTER (status = 'skipped') AS skipped, count(*) FILTER (status = 'failed') AS failed
FROM (SELECT 1 AS run, * FROM first_run UNION ALL SELECT 2, * FROM second_run) GROUP BY ALL
"""

BACKFILL_FROM_ARCHIVE = f"""
WITH chosen AS (
    SELECT *, subreddit IS NULL OR {INVALID_COMMENT} AS invalid
    FROM (SELECT * REPLACE (lower(subreddit) AS subreddit, coalesce(author, 'None') AS author) FROM archive_comments)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY invalid, record_id) = 1
), compared AS (
    SELECT id, bool_or(chosen.body IS NOT DISTINCT FROM kept.body) AS same
    FROM chosen JOIN community_comments kept USING (id) GROUP BY id
)
SELECT id, CASE WHEN same THEN 'same' WHEN NOT same THEN 'differs' WHEN invalid THEN 'failed'
                ELSE 'inserted' END AS outcome, subreddit, author, created_utc, body
FROM chosen LEFT JOIN compared USING (id)
"""

_RESULTS_OF_2017 = (
    f"(FROM {normalize_rows_sql('submission_results', 'selftext')} WHERE {IN_2017})"
)
_INVALID_SUBMISSION = invalid_row_predicate(
    id=15,
    name=15,
    subreddit=50,
    author=20,
    author_flair_text=100,
    author_flair_css=100,
    permalink=100,
    domain=1000,
    url=1000,
    title=1000,
    selftext=40000,
)

LOAD_SUBMISSIONS = f"""
SELECT id, subreddit, author, author_flair_text, author_flair_css, created, created_utc, domain, downs, ups, score,
       num_comments, name, permalink, url, selftext, title
FROM {loaded(_RESULTS_OF_2017, "submissions", "result_id", _INVALID_SUBMISSION)} WHERE status = 'inserted'
"""

FIRST_SUBMISSION = f"""
SELECT lower(subreddit) AS subreddit, min(created_utc) AS first_created_utc,
       first(id ORDER BY created_utc, id) AS first_id, count(DISTINCT id) AS submissions
FROM {_RESULTS_OF_2017} WHERE id IS NOT NULL AND subreddit IS NOT NULL GROUP BY 1
"""

# Each author's most recent valid listings, deduplicated by ID, including any that are already stored.
RETAINED_LISTINGS = f"""(
    FROM (
        FROM {normalize_rows_sql("history_listings", "body")}
        WHERE id IS NOT NULL
          AND NOT contains(concat(id, subreddit, link_permalink, author_flair_text, author_flair_css), chr(0))
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY listing_id) = 1
    ) QUALIFY row_number() OVER (PARTITION BY lower(author) ORDER BY created_utc DESC NULLS LAST, id DESC) <= 1000
)"""

LOAD_AUTHOR_HISTORY = f"""
SELECT id, author, subreddit, created, created_utc, author_flair_text, author_flair_css, link_permalink, body
FROM {RETAINED_LISTINGS} ANTI JOIN user_comments USING (id)
"""

COMMENT_REJECTS = """
WITH cells AS (
    SELECT delivery_id, id, unnest(range(8)) AS place, unnest([15, 50, 15, 15, 20, 100, 100, 50000]) AS longest,
           unnest(['id', 'subreddit', 'parent_id', 'link_id', 'author', 'author_flair_text',
                   'author_flair_css_class', 'body']) AS column_name,
           unnest([id, subreddit, parent_id, link_id, replace(author, chr(0), ''), author_flair_text,
                   author_flair_css_class, replace(body, chr(0), '')]) AS text
    FROM comment_feed
), faults AS (
    SELECT *, CASE WHEN id IS NULL THEN 1 WHEN length(text) > longest THEN 2
                   WHEN contains(text, chr(0)) THEN 3 END AS kind
    FROM cells
)
SELECT delivery_id, id, ['null_id', 'too_long', 'nul_character'][kind] AS reason, column_name
FROM faults WHERE kind IS NOT NULL QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY kind, place) = 1
"""

LATEST_COMMENT_IDS = """
SELECT lower(subreddit) AS subreddit,
       row_number() OVER (PARTITION BY lower(subreddit) ORDER BY created_utc DESC NULLS FIRST, id DESC)::INT AS rank,
       id, created_utc
FROM community_comments QUALIFY rank <= 500
"""

DATABASE_ROUND_TRIP = "SELECT * FROM submissions"
