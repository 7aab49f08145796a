"""DuckDB SQL equivalents of the plans in :mod:`hubbub.plans.timelines`."""

from hubbub.plans.shared_sql import TWEETS, link, schedule

_LATEST_TWEETS = f"""(
    FROM {TWEETS} WHERE tweet.id_str IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY tweet.id_str ORDER BY page_id DESC, place DESC) = 1
)"""

EXPORT_TIMELINE_CSV = f"""
SELECT nullif(tweet.author.screen_name, '') AS screen_name, epoch_us(tweet.created_at) / 1e6 AS created_at_utc,
       nullif(tweet.lang, '') AS lang, tweet.favorite_count, tweet.retweet_count,
       CASE WHEN tweet.retweeted THEN nullif(tweet.retweeted_status.author.name, '') END AS retweet_author,
       nullif(array_to_string([tag.text FOR tag IN tweet.entities.hashtags], ' '), '') AS hashtags,
       nullif(array_to_string([url.expanded_url FOR url IN tweet.entities.urls], ' '), '') AS urls,
       nullif(tweet.text, '') AS text
FROM {TWEETS}
"""

LOAD_TIMELINES = f"""
SELECT tweet.id_str, copies.account, tweet.created_at, tweet.lang, tweet.favorite_count, tweet.retweet_count,
       tweet.retweeted_status.author.name AS retweet_of,
       coalesce([tag.text FOR tag IN tweet.entities.hashtags IF tag.text IS NOT NULL], []) AS hashtags,
       coalesce([url.expanded_url FOR url IN tweet.entities.urls IF url.expanded_url IS NOT NULL], []) AS urls,
       tweet.text, min(fetched_at) OVER same AS first_fetched, max(fetched_at) OVER same AS last_fetched
FROM {TWEETS} copies JOIN (SELECT page_id, fetched_at FROM timeline_pages) USING (page_id)
WHERE tweet.id_str IS NOT NULL WINDOW same AS (PARTITION BY tweet.id_str)
QUALIFY row_number() OVER (same ORDER BY page_id DESC, place DESC) = 1
"""

HASHTAG_TREND = f"""
SELECT hashtag, period, count(*) AS tweets, count(DISTINCT account) AS accounts,
       coalesce(sum(favorite_count), 0)::BIGINT AS favorites
FROM (
    SELECT DISTINCT tweet.id_str, account, tweet.favorite_count, strftime(tweet.created_at, '%G%V') AS period,
           unnest([lower(tag.text) FOR tag IN tweet.entities.hashtags]) AS hashtag
    FROM {_LATEST_TWEETS}
) WHERE hashtag <> '' AND period IS NOT NULL GROUP BY ALL
"""

ACCOUNT_SCHEDULE = schedule(
    f"""(
    SELECT account, tweet.created_at AS created_utc FROM {_LATEST_TWEETS}
    UNION ALL SELECT lower(account), NULL FROM timeline_pages
)""",
    "account",
)


def _most_frequent(value_expr: str) -> str:
    return f"""(
    SELECT account, first(value ORDER BY size DESC, value) AS value
    FROM (SELECT account, {value_expr} AS value, count(*) AS size FROM latest WHERE value IS NOT NULL GROUP BY ALL)
    GROUP BY account
)"""


ACCOUNT_ENGAGEMENT = f"""
WITH latest AS (SELECT *, tweet.retweeted_status IS NULL AS own FROM {_LATEST_TWEETS})
SELECT account, count(*) FILTER (own) AS originals, count(*) FILTER (NOT own) AS retweets,
       coalesce(sum(tweet.favorite_count) FILTER (own), 0)::BIGINT AS favorites,
       coalesce(sum(tweet.retweet_count) FILTER (own), 0)::BIGINT AS shares,
       first(tweet.id_str ORDER BY tweet.favorite_count DESC, tweet.id_str)
           FILTER (own AND tweet.favorite_count IS NOT NULL) AS best_tweet,
       sources.value AS top_source, languages.value AS main_lang
FROM latest
LEFT JOIN {_most_frequent("tweet.retweeted_status.author.name")} sources USING (account)
LEFT JOIN {_most_frequent("tweet.lang")} languages USING (account)
GROUP BY ALL
"""

CROSS_PLATFORM_LINKS = f"""
WITH forum AS (
    SELECT {link("url")} AS link, count(DISTINCT id) AS submissions, min(created_utc) AS first_forum
    FROM submissions WHERE created_utc IS NOT NULL GROUP BY 1
), microblog AS (
    SELECT {link("url.expanded_url")} AS link, count(DISTINCT id_str) AS tweets, min(created_at) AS first_microblog
    FROM (SELECT tweet.id_str, tweet.created_at, unnest(tweet.entities.urls) AS url FROM {TWEETS})
    WHERE id_str IS NOT NULL AND created_at IS NOT NULL GROUP BY 1
)
SELECT link, submissions, tweets, first_forum, first_microblog,
       CASE WHEN first_forum < first_microblog THEN 'forum' WHEN first_forum > first_microblog THEN 'microblog'
            ELSE 'tie' END AS leader
FROM forum JOIN microblog USING (link)
"""
