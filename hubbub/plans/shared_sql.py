"""DuckDB SQL fragments shared by the ``*_sql`` modules."""

VALID_TIMESTAMP = "year(created_utc) BETWEEN 2010 AND 2030"
IN_2017 = "created_utc BETWEEN '2017-01-01 00:00:00' AND '2017-12-31 23:59:59'"
WORDS = r"regexp_extract_all(lower(body), '[\p{L}\p{N}]+')"
DAYS = "['0Sun', '1Mon', '2Tues', '3Wed', '4Thu', '5Fri', '6Sat']"

COMMUNITIES = "(SELECT DISTINCT lower(subreddit) AS subreddit FROM community_comments)"
REGISTERED = "(SELECT DISTINCT lower(subreddit) AS subreddit FROM community_registry WHERE subreddit IS NOT NULL)"
WEEKS_OF_2017 = (
    "(SELECT (201700 + week)::VARCHAR AS period FROM range(1, 53) weeks(week))"
)

DEDUPLICATED_COMMENTS = """(
    SELECT id, min(lower(subreddit)) AS subreddit, min(parent_id) AS parent_id, min(link_id) AS link_id,
           min(nullif(lower(author), 'none')) AS author, min(created_utc) AS created_utc,
           min(author_flair_text) AS author_flair_text, min(body) AS body
    FROM community_comments GROUP BY id
)"""

AUTHORED_COMMENTS = """(
    SELECT lower(author) AS author, id, lower(subreddit) AS subreddit, created_utc, body
    FROM (FROM community_comments UNION ALL BY NAME FROM user_comments) WHERE lower(author) <> 'none'
)"""

POSTING_TIMES = f"(SELECT author, id, min(created_utc) AS created_utc FROM {AUTHORED_COMMENTS} WHERE {VALID_TIMESTAMP} GROUP BY ALL)"

TWEETS = """(
    FROM (
        SELECT page_id, lower(account) AS account, unnest(tweets) AS tweet, generate_subscripts(tweets, 1) AS place
        FROM timeline_pages
    ) WHERE tweet IS NOT NULL
)"""

COMMENT_COLUMNS = """id, subreddit, parent_id, link_id, author, created, created_utc,
    author_flair_text, author_flair_css, edited, body"""


def invalid_row_predicate(**max_lengths: int) -> str:
    """Build a predicate that is true if the ID is null or any given column is too long or contains U+0000."""
    violations = " OR ".join(
        f"length({column}) > {limit} OR contains({column}, chr(0))"
        for column, limit in max_lengths.items()
    )
    return f"coalesce(id IS NULL OR {violations}, false)"


INVALID_COMMENT = invalid_row_predicate(
    id=15,
    subreddit=50,
    parent_id=15,
    link_id=15,
    author=20,
    author_flair_text=100,
    author_flair_css=100,
    body=50000,
)


def mentions(text: str) -> str:
    """Build a predicate that matches lowercased ``text`` against a watch term's LIKE ``pattern``."""
    return rf"lower({text}) LIKE pattern ESCAPE '\'"


def seconds_between_sql(start: str, end: str) -> str:
    """Build an expression for the elapsed seconds from ``start`` to ``end``."""
    return f"((epoch_us({end}) - epoch_us({start})) / 1e6)"


def epoch_to_timestamp_sql(epoch: str) -> str:
    """Build an expression that converts epoch seconds to a timestamp, or NULL if non-finite or out of range."""
    valid_epoch = f"(CASE WHEN isfinite({epoch}) AND {epoch} >= -62135596800 AND {epoch} < 253402300800 THEN {epoch} END)"
    return f"make_timestamp(floor({valid_epoch})::BIGINT * 1000000 + round(({valid_epoch} - floor({valid_epoch})) * 1e6)::BIGINT)"


def link(url: str) -> str:
    """Build an expression that strips the query string, fragment and trailing slashes from a URL."""
    return f"nullif(rtrim(regexp_extract({url}, '^[^?#]*'), '/'), '')"


def normalize_rows_sql(source: str, text_column: str) -> str:
    """Build a subquery that normalizes author, timestamps and flair CSS, and strips U+0000 from ``text_column``."""
    return f"""(
    SELECT * REPLACE (
        coalesce(replace(author, chr(0), ''), 'None') AS author, replace({text_column}, chr(0), '') AS {text_column},
        {epoch_to_timestamp_sql("created")} AS created, {epoch_to_timestamp_sql("created_utc")} AS created_utc
    ), author_flair_css_class AS author_flair_css
    FROM {source}
)"""


def normalize_comments_sql(source: str) -> str:
    """Build a subquery that normalizes raw comments for loading into the comment table."""
    is_edited = "coalesce(edited = 'true' OR try_cast(edited AS DOUBLE) NOT IN (0, 'NaN'::DOUBLE), false)"
    return f"(SELECT * REPLACE (lower(subreddit) AS subreddit, {is_edited} AS edited) FROM {normalize_rows_sql(source, 'body')})"


def loaded(source: str, target_table: str, order_by: str, is_invalid: str) -> str:
    """Build a subquery that adds the ``status`` (inserted, skipped or failed) each row would get in a row-by-row load."""
    preceding_window = f"PARTITION BY id ORDER BY {order_by} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return f"""(
    SELECT *, CASE WHEN id IN (SELECT id FROM {target_table}) OR bool_or(NOT invalid) OVER ({preceding_window}) THEN 'skipped'
                   WHEN invalid THEN 'failed' ELSE 'inserted' END AS status
    FROM (SELECT *, {is_invalid} AS invalid FROM {source})
)"""


def schedule(source: str, group_key: str, day_labels: str = DAYS) -> str:
    """Build a query that counts rows by ``created_utc`` weekday and hour, as seven ``dow, h1..h24`` rows per key."""
    hour_columns = ", ".join(
        f"count(*) FILTER (dayofweek(created_utc) = day AND hour(created_utc) = {hour}) AS h{hour + 1}"
        for hour in range(24)
    )
    exploded_by_day = f"(SELECT *, unnest(range(7)) AS day FROM {source})"
    return f"SELECT {group_key}, {day_labels}[day + 1] AS dow, {hour_columns} FROM {exploded_by_day} GROUP BY ALL"
