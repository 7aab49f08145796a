"""DuckDB SQL equivalents of the plans in :mod:`hubbub.plans.communities`."""

from hubbub.plans.shared_sql import (
    AUTHORED_COMMENTS,
    DAYS,
    DEDUPLICATED_COMMENTS,
    VALID_TIMESTAMP,
    REGISTERED,
    link,
)

_MONTHLY_ACTIVITY = f"""(
    SELECT lower(author) AS author, lower(subreddit) AS subreddit, date_trunc('month', created_utc) AS month,
           count(DISTINCT id) AS size
    FROM community_comments WHERE lower(author) <> 'none' AND {VALID_TIMESTAMP} GROUP BY ALL
)"""

_DEDUPLICATED_SUBMISSIONS = """(
    SELECT id, max(lower(subreddit)) AS subreddit, max(nullif(lower(author), 'none')) AS author,
           max(created_utc) AS created_utc, max(lower(domain)) AS domain, max(score) AS score,
           max(num_comments) AS num_comments, max(url) AS url, max(title) AS title
    FROM submissions GROUP BY id
)"""

COMMUNITY_SCHEDULE_LOCAL_TIME = f"""
WITH clocks AS (
    SELECT lower(subreddit) AS subreddit, id, timezone('America/New_York', timezone('UTC', min(created_utc))) AS clock
    FROM community_comments WHERE {VALID_TIMESTAMP} GROUP BY 1, 2
), grid AS (FROM (SELECT DISTINCT subreddit FROM clocks), range(7) days(day), range(24) hours(hour))
SELECT subreddit, {DAYS}[day + 1] AS dow, hour::INT AS hour, count(id) AS comments,
       count(id) / sum(count(id)) OVER (PARTITION BY subreddit) AS share
FROM grid LEFT JOIN (SELECT *, dayofweek(clock) AS day, hour(clock) AS hour FROM clocks) USING (subreddit, day, hour)
GROUP BY subreddit, day, hour
"""

COMMUNITY_ACTIVITY_ROLLUP = """
SELECT subreddit, month, count(DISTINCT id) AS comments, count(DISTINCT nullif(lower(author), 'none')) AS authors,
       count(DISTINCT link_id) AS threads, count(DISTINCT id) FILTER (edited) AS edited,
       count(DISTINCT id) FILTER (body IN ('[deleted]', '[removed]')) AS deleted
FROM (
    SELECT * REPLACE (lower(subreddit) AS subreddit), coalesce(strftime(created_utc, '%Y%m'), 'unknown') AS month
    FROM community_comments
) GROUP BY CUBE (subreddit, month) HAVING count(*) > 0
"""

COMMUNITY_QUIET_HOURS = f"""
WITH timed AS (FROM {DEDUPLICATED_COMMENTS} WHERE author IS NOT NULL AND created_utc IS NOT NULL),
stretches AS (
    SELECT author, start, count(*) FILTER ((hour(created_utc) - start + 24) % 24 < 6) AS size
    FROM timed, range(24) starts(start) GROUP BY ALL HAVING count(*) >= 20
), regulars AS (SELECT author, first(start ORDER BY size, start)::INT AS quiet_start FROM stretches GROUP BY author)
SELECT subreddit, quiet_start, count(DISTINCT author) AS regulars,
       count(DISTINCT author) / sum(count(DISTINCT author)) OVER (PARTITION BY subreddit) AS share
FROM timed JOIN regulars USING (author) GROUP BY subreddit, quiet_start
"""

AUTHOR_RETENTION = f"""
WITH visits AS (SELECT *, min(month) OVER (PARTITION BY subreddit, author) AS joined FROM {_MONTHLY_ACTIVITY}),
cohorts AS (SELECT subreddit, joined, count(DISTINCT author) AS cohort_size FROM visits GROUP BY ALL)
SELECT subreddit, strftime(joined, '%Y%m') AS cohort, date_diff('month', joined, month)::INT AS months_later,
       count(*) AS active, cohort_size, count(*) / cohort_size AS retention
FROM visits JOIN cohorts USING (subreddit, joined) GROUP BY subreddit, joined, month, cohort_size
"""

COMMUNITY_OVERLAP = f"""
WITH visits AS (
    SELECT *, count(*) OVER (PARTITION BY subreddit) AS size FROM (SELECT DISTINCT author, subreddit FROM {AUTHORED_COMMENTS})
)
SELECT a.subreddit AS subreddit_a, b.subreddit AS subreddit_b, a.size AS authors_a, b.size AS authors_b,
       count(*) AS shared, count(*) / (a.size + b.size - count(*)) AS jaccard
FROM visits a JOIN visits b ON a.author = b.author AND a.subreddit < b.subreddit GROUP BY 1, 2, 3, 4
"""

COMMUNITY_MIGRATION = f"""
WITH homes AS (
    SELECT author, month, first(subreddit ORDER BY size DESC, subreddit) AS home FROM {_MONTHLY_ACTIVITY} GROUP BY ALL
)
SELECT strftime(later.month, '%Y%m') AS period, earlier.home AS from_subreddit, later.home AS to_subreddit,
       count(*) AS authors
FROM homes earlier JOIN homes later ON later.author = earlier.author AND later.month = earlier.month + INTERVAL 1 MONTH
WHERE earlier.home <> later.home GROUP BY ALL
"""

TOP_SUBMISSIONS = f"""
SELECT subreddit, strftime(created_utc, '%Y%m') AS period,
       row_number() OVER (
           PARTITION BY subreddit, period ORDER BY score DESC, num_comments DESC NULLS LAST, id
       )::INT AS rank,
       id, title, score, num_comments, median(score::DOUBLE) OVER (PARTITION BY subreddit, period) AS median_score
FROM {_DEDUPLICATED_SUBMISSIONS} WHERE subreddit IS NOT NULL AND created_utc IS NOT NULL AND score IS NOT NULL
QUALIFY rank <= 10
"""

DOMAIN_LEADERBOARD = f"""
SELECT subreddit, domain, count(*) AS submissions, count(DISTINCT author) AS authors, avg(score) AS mean_score,
       count(*) / sum(count(*)) OVER (PARTITION BY subreddit) AS share,
       row_number() OVER (PARTITION BY subreddit ORDER BY count(*) DESC, domain)::INT AS rank
FROM {_DEDUPLICATED_SUBMISSIONS} WHERE subreddit IS NOT NULL AND NOT starts_with(domain, 'self.') GROUP BY subreddit, domain
"""

CROSSPOSTED_LINKS = f"""
SELECT {link("url")} AS link, count(*) AS submissions, count(DISTINCT subreddit) AS communities,
       min(created_utc) AS first_seen, max(created_utc) AS last_seen,
       first(subreddit ORDER BY created_utc, subreddit) AS first_subreddit,
       coalesce(sum(score), 0)::BIGINT AS total_score
FROM {_DEDUPLICATED_SUBMISSIONS} WHERE subreddit IS NOT NULL AND created_utc IS NOT NULL
GROUP BY 1 HAVING link IS NOT NULL AND communities >= 2
"""

COMMUNITY_REFERENCES = f"""
SELECT lower(subreddit) AS from_subreddit, to_subreddit, count(DISTINCT id) FILTER (is_comment) AS comments,
       count(DISTINCT id) FILTER (NOT is_comment) AS submissions,
       count(DISTINCT nullif(lower(author), 'none')) AS authors, min(created_utc) FILTER ({VALID_TIMESTAMP}) AS first_seen,
       to_subreddit IN {REGISTERED} AS registered
FROM (
    SELECT *, unnest(regexp_extract_all(lower(text), '/r/([a-z0-9_]+)', 1)) AS to_subreddit
    FROM (
        SELECT true AS is_comment, id, subreddit, author, created_utc, body AS text FROM community_comments
        UNION ALL SELECT false, id, subreddit, author, created_utc, unnest([title, selftext]) FROM submissions
    )
) WHERE lower(subreddit) <> to_subreddit GROUP BY 1, 2
"""
