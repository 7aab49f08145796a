"""Schemas and column length limits for the stored and landed tables."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
TIME = TimestampNTZType()
EPOCH = DoubleType()
INT = IntegerType()
LONG = LongType()
FLAG = BooleanType()


def struct(**fields: DataType) -> StructType:
    """Build a struct of nullable fields, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def _build_landed_schema(
    sequence_col: str, landed_at_col: str, record_schema: StructType
) -> StructType:
    """Prepend the landing sequence number and timestamp columns to a record schema."""
    return StructType(
        [
            StructField(sequence_col, LONG),
            StructField(landed_at_col, TIME),
            *record_schema.fields,
        ]
    )


def _build_submission_schema(
    flair_css_col: str, timestamp_type: DataType
) -> StructType:
    return struct(
        id=TEXT,
        subreddit=TEXT,
        author=TEXT,
        author_flair_text=TEXT,
        **{flair_css_col: TEXT},
        created=timestamp_type,
        created_utc=timestamp_type,
        domain=TEXT,
        downs=INT,
        ups=INT,
        score=INT,
        num_comments=INT,
        name=TEXT,
        permalink=TEXT,
        url=TEXT,
        selftext=TEXT,
        title=TEXT,
    )


COMMENTS = struct(
    id=TEXT,
    subreddit=TEXT,
    parent_id=TEXT,
    link_id=TEXT,
    author=TEXT,
    created=TIME,
    created_utc=TIME,
    author_flair_text=TEXT,
    author_flair_css=TEXT,
    edited=FLAG,
    body=TEXT,
)
HISTORY = struct(
    id=TEXT,
    author=TEXT,
    subreddit=TEXT,
    created=TIME,
    created_utc=TIME,
    author_flair_text=TEXT,
    author_flair_css=TEXT,
    link_permalink=TEXT,
    body=TEXT,
)
SUBMISSIONS = _build_submission_schema("author_flair_css", TIME)
REGISTRY = struct(subreddit=TEXT)
WATCH_TERMS = struct(topic=TEXT, pattern=TEXT)

RAW_COMMENT = struct(
    id=TEXT,
    subreddit=TEXT,
    parent_id=TEXT,
    link_id=TEXT,
    link_permalink=TEXT,
    author=TEXT,
    author_flair_text=TEXT,
    author_flair_css_class=TEXT,
    created=EPOCH,
    created_utc=EPOCH,
    edited=TEXT,
    body=TEXT,
)
RAW_SUBMISSION = _build_submission_schema("author_flair_css_class", EPOCH)
TWEET = struct(
    id_str=TEXT,
    author=struct(screen_name=TEXT),
    created_at=TIME,
    lang=TEXT,
    favorite_count=INT,
    retweet_count=INT,
    retweeted=FLAG,
    retweeted_status=struct(author=struct(name=TEXT)),
    entities=struct(
        hashtags=ArrayType(struct(text=TEXT)),
        urls=ArrayType(struct(expanded_url=TEXT)),
    ),
    text=TEXT,
)

COMMENT_FEED = _build_landed_schema("delivery_id", "arrived_at", RAW_COMMENT)
HISTORY_LISTINGS = _build_landed_schema("listing_id", "fetched_at", RAW_COMMENT)
SUBMISSION_RESULTS = _build_landed_schema("result_id", "fetched_at", RAW_SUBMISSION)
THREAD_DOCS = _build_landed_schema("fetch_id", "fetched_at", struct(doc=TEXT))
TIMELINE_PAGES = _build_landed_schema(
    "page_id", "fetched_at", struct(account=TEXT, tweets=ArrayType(TWEET))
)
ARCHIVE_COMMENTS = _build_landed_schema("record_id", "retrieved_at", COMMENTS)
ACCOUNT_REVIEWS = _build_landed_schema(
    "review_id", "reviewed_at", struct(author=TEXT, automated=FLAG)
)

STORED_TABLES = {
    "community_comments": COMMENTS,
    "user_comments": HISTORY,
    "submissions": SUBMISSIONS,
    "community_registry": REGISTRY,
    "watch_terms": WATCH_TERMS,
}
LANDED_TABLES = {
    "comment_feed": COMMENT_FEED,
    "history_listings": HISTORY_LISTINGS,
    "submission_results": SUBMISSION_RESULTS,
    "thread_docs": THREAD_DOCS,
    "timeline_pages": TIMELINE_PAGES,
    "archive_comments": ARCHIVE_COMMENTS,
    "account_reviews": ACCOUNT_REVIEWS,
}

# Maximum length in characters of each string column in a stored table; None means unlimited.
COMMENT_LIMITS = {
    "id": 15,
    "subreddit": 50,
    "parent_id": 15,
    "link_id": 15,
    "author": 20,
    "author_flair_text": 100,
    "author_flair_css": 100,
    "body": 50_000,
}
SUBMISSION_LIMITS = {
    "id": 15,
    "subreddit": 50,
    "author": 20,
    "author_flair_text": 100,
    "author_flair_css": 100,
    "domain": 1000,
    "name": 15,
    "permalink": 100,
    "url": 1000,
    "selftext": 40_000,
    "title": 1000,
}
HISTORY_LIMITS = {field.name: None for field in HISTORY if field.dataType == TEXT}
