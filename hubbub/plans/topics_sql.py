"""DuckDB SQL equivalents of the plans in :mod:`hubbub.plans.topics`."""

from hubbub.plans.shared_sql import (
    AUTHORED_COMMENTS,
    COMMUNITIES,
    DEDUPLICATED_COMMENTS,
    VALID_TIMESTAMP,
    TWEETS,
    WEEKS_OF_2017,
    WORDS,
    mentions,
)

_TOPICS = "(SELECT DISTINCT topic FROM watch_terms)"
_MENTIONS = f"""(
    SELECT topic, id, lower(subreddit) AS subreddit, created_utc
    FROM community_comments JOIN watch_terms ON {mentions("body")}
)"""

WATCHLIST_TREND = f"""
WITH hits AS (
    SELECT topic, subreddit, strftime(created_utc, '%G%V') AS period, count(DISTINCT id) AS found
    FROM {_MENTIONS} GROUP BY ALL
), volume AS (
    SELECT lower(subreddit) AS subreddit, strftime(created_utc, '%G%V') AS period, count(DISTINCT id) AS total
    FROM community_comments GROUP BY ALL
)
SELECT topic, subreddit, period, coalesce(found, 0) AS mentions, coalesce(total, 0) AS comments,
       coalesce(found, 0) / total AS share
FROM (FROM {_TOPICS}, {COMMUNITIES}, {WEEKS_OF_2017})
LEFT JOIN hits USING (topic, subreddit, period) LEFT JOIN volume USING (subreddit, period)
"""

CROSS_PLATFORM_TREND = f"""
WITH texts(kind, id, time, text) AS (
    SELECT 'comment', id, created_utc, body FROM community_comments
    UNION ALL SELECT 'submission', id, created_utc, title FROM submissions
    UNION ALL SELECT 'tweet', tweet.id_str, tweet.created_at, tweet.text FROM {TWEETS}
), hits AS (
    SELECT topic, strftime(time, '%G%V') AS period, kind, id FROM texts JOIN watch_terms ON {mentions("text")}
)
SELECT topic, period, count(DISTINCT id) FILTER (kind = 'comment') AS comments,
       count(DISTINCT id) FILTER (kind = 'submission') AS submissions,
       count(DISTINCT id) FILTER (kind = 'tweet') AS tweets
FROM (FROM {_TOPICS}, {WEEKS_OF_2017}) LEFT JOIN hits USING (topic, period) GROUP BY ALL
"""

TOPIC_SPIKES = f"""
WITH daily AS (
    SELECT topic, created_utc::DATE AS day, count(DISTINCT id) AS mentions FROM {_MENTIONS} GROUP BY ALL
), compared AS (
    SELECT today.topic, today.day, today.mentions, coalesce(sum(past.mentions), 0) AS earlier
    FROM daily today
    LEFT JOIN daily past ON past.topic = today.topic AND today.day - past.day BETWEEN 1 AND 28 GROUP BY ALL
)
SELECT topic, day, mentions, earlier / 28 AS baseline, mentions / (nullif(earlier, 0) / 28) AS ratio
FROM compared WHERE year(day) = 2017 AND mentions >= 5 AND mentions * 28 >= earlier * 3
"""

TOPIC_COOCCURRENCE = f"""
WITH hits AS (SELECT *, count(*) OVER (PARTITION BY topic) AS total FROM (SELECT DISTINCT topic, id FROM {_MENTIONS}))
SELECT a.topic AS topic_a, b.topic AS topic_b, count(*) AS together, a.total AS count_a, b.total AS count_b,
       count(*) * (SELECT count(DISTINCT id) FROM community_comments) / (a.total * b.total) AS lift
FROM hits a JOIN hits b ON a.id = b.id AND a.topic < b.topic GROUP BY a.topic, b.topic, a.total, b.total
"""

TOPIC_SPREAD = f"""
WITH arrivals AS (
    SELECT topic, subreddit, min(created_utc) AS first_seen, first(id ORDER BY created_utc, id) AS first_id,
           count(DISTINCT id) AS mentions
    FROM {_MENTIONS} WHERE {VALID_TIMESTAMP} GROUP BY ALL
)
SELECT *, (epoch_us(first_seen) - epoch_us(min(first_seen) OVER (PARTITION BY topic))) // 1000000 AS lag_seconds,
       row_number() OVER (PARTITION BY topic ORDER BY first_seen, subreddit)::INT AS position
FROM arrivals
"""

TOPIC_TOP_AUTHORS = f"""
WITH hits AS (
    SELECT topic, author, count(DISTINCT id) AS mentions
    FROM {AUTHORED_COMMENTS} JOIN watch_terms ON {mentions("body")} GROUP BY ALL
)
SELECT topic, row_number() OVER (PARTITION BY topic ORDER BY mentions DESC, author)::INT AS rank, author, mentions,
       mentions / written AS own_share, mentions / sum(mentions) OVER (PARTITION BY topic) AS topic_share
FROM hits JOIN (SELECT author, count(DISTINCT id) AS written FROM {AUTHORED_COMMENTS} GROUP BY ALL) USING (author)
QUALIFY rank <= 20
"""

TOPIC_CASCADES = f"""
WITH RECURSIVE nodes AS (
    SELECT DISTINCT topic, id, parent_id FROM {_MENTIONS} JOIN {DEDUPLICATED_COMMENTS} USING (id)
), members(topic, root_id, id, depth) AS (
    SELECT node.topic, node.id, node.id, 0
    FROM nodes node ANTI JOIN nodes parent ON parent.topic = node.topic AND node.parent_id = 't1_' || parent.id
    UNION ALL
    SELECT members.topic, root_id, nodes.id, depth + 1
    FROM members JOIN nodes ON nodes.topic = members.topic AND nodes.parent_id = 't1_' || members.id
)
SELECT topic, root_id, count(*) AS comments, max(depth) AS depth FROM members GROUP BY ALL HAVING count(*) >= 2
"""

RISING_WORDS = f"""
WITH weekly AS (
    SELECT week, word, count(DISTINCT id) AS uses
    FROM (SELECT date_trunc('week', created_utc)::DATE AS week, id, unnest({WORDS}) AS word FROM community_comments)
    GROUP BY ALL
), compared AS (
    SELECT strftime(now.week, '%G%V') AS period, now.word, now.uses, coalesce(past.uses, 0) AS previous,
           (now.uses + 1) / (previous + 1) AS growth
    FROM weekly now LEFT JOIN weekly past ON past.word = now.word AND past.week = now.week - 7
    WHERE isoyear(now.week) = 2017 AND now.uses >= 5
)
SELECT period, row_number() OVER (PARTITION BY period ORDER BY growth DESC, uses DESC, word)::INT AS rank,
       word, uses, previous, growth
FROM compared QUALIFY rank <= 20
"""

COMMUNITY_KEYWORDS = f"""
WITH used AS (
    SELECT subreddit, word, count(DISTINCT id) AS uses, (sum(uses) OVER (PARTITION BY word))::BIGINT AS all_uses
    FROM (SELECT lower(subreddit) AS subreddit, id, unnest({WORDS}) AS word FROM community_comments)
    GROUP BY subreddit, word
), sizes AS (
    SELECT lower(subreddit) AS subreddit, count(DISTINCT id) AS size, sum(size) OVER () AS total
    FROM community_comments GROUP BY 1
)
SELECT subreddit,
       row_number() OVER (PARTITION BY subreddit ORDER BY uses / all_uses DESC, uses DESC, word)::INT AS rank,
       word, uses, all_uses, (uses / size) / (all_uses / total) AS lift
FROM used JOIN sizes USING (subreddit) WHERE uses >= 5 QUALIFY rank <= 10
"""

COORDINATED_POSTING = r"""
SELECT created_utc::DATE AS day, trim(regexp_replace(lower(body), '[ \t\r\n]+', ' ', 'g'), ' ') AS message,
       count(DISTINCT lower(author)) AS authors, count(DISTINCT id) AS comments,
       count(DISTINCT lower(subreddit)) AS communities, min(created_utc) AS first_seen, max(created_utc) AS last_seen
FROM community_comments WHERE lower(author) <> 'none' AND created_utc IS NOT NULL
GROUP BY 1, 2 HAVING length(message) >= 30 AND authors >= 3
"""
