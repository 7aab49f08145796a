"""CSV reader and writer for flattened timelines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_replace

from hubbub.sources import files
from hubbub.sources.schemas import EPOCH, INT, TEXT, struct

TIMELINE_SCHEMA = struct(
    screen_name=TEXT,
    created_at_utc=EPOCH,
    lang=TEXT,
    favorite_count=INT,
    retweet_count=INT,
    retweet_author=TEXT,
    hashtags=TEXT,
    urls=TEXT,
    text=TEXT,
)

# Columns whose CSV header differs from their name in the schema.
CSV_HEADER_NAMES = {
    "screen_name": "author.screen_name",
    "retweet_author": "retweet_status.author.name",
}

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_timeline_csv(tweets: DataFrame, path: str) -> None:
    """Overwrite ``path`` with CSV files that have a header and minimal quoting.

    Epochs are written as plain decimals such as ``1483228800.0``, never in scientific notation. A failed
    export leaves the previous one in place.
    """
    epoch_str = col("created_at_utc").cast("decimal(18,6)").cast("string")
    formatted_df = tweets.withColumn(
        "created_at_utc", regexp_replace(epoch_str, "0{1,5}$", "")
    )
    output_df = formatted_df.select(*TIMELINE_SCHEMA.names).withColumnsRenamed(
        CSV_HEADER_NAMES
    )
    with files.staged(tweets.sparkSession, path, replace=True) as staging_path:
        output_df.write.options(**_CSV_OPTIONS, emptyValue="").csv(staging_path)


def read_timeline_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a timeline CSV export. Empty strings are read as null."""
    return (
        spark.read.schema(TIMELINE_SCHEMA)
        .options(**_CSV_OPTIONS, multiLine=True, mode="FAILFAST")
        .csv(path)
    )
