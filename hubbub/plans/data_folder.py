"""Helpers for reading and copying the tables in a data directory."""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hubbub.operators.watchlist import Watchlist
from hubbub.sources import schemas
from hubbub.sources.tables import append_history, open_comments, read_table

# Default reporting year. Its first ISO week starts on January 2.
YEAR_START = "20170101000000"
ISO_YEAR_START = "20170102000000"
YEAR_END = "20171231235959"

_SCHEMAS = schemas.STORED_TABLES | schemas.LANDED_TABLES


class TableCopy:
    """A table copy that records its initial files so appended rows can be identified later."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._copied_files = self._files()

    def added_rows(self) -> DataFrame:
        """Read the rows from files added since the table was copied."""
        return self.spark.read.schema(self.schema).parquet(
            *(self._files() - self._copied_files)
        )

    def _files(self) -> set[str]:
        return set(
            map(unquote, read_table(self.spark, self.path, self.schema).inputFiles())
        )


class DataFolder:
    """A directory that stores each table as ``<name>.parquet``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.folder = str(data_dir).rstrip("/")

    def path(self, table_name: str) -> str:
        """Return the path to a table."""
        return f"{self.folder}/{table_name}.parquet"

    def table(self, table_name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return read_table(self.spark, self.path(table_name), _SCHEMAS[table_name])

    @property
    def comments(self) -> DataFrame:
        """Comments from the collected communities."""
        return open_comments(self.spark, self.path("community_comments"))

    @property
    def history(self) -> DataFrame:
        """Comment history of the tracked authors."""
        return self.table("user_comments")

    @property
    def submissions(self) -> DataFrame:
        """Submissions, the posts that start threads."""
        return self.table("submissions")

    @property
    def pages(self) -> DataFrame:
        """Raw microblog timeline pages."""
        return self.table("timeline_pages")

    @property
    def watchlist(self) -> Watchlist:
        """The topic watchlist, built from ``watch_terms``."""
        return Watchlist(self.table("watch_terms"))

    def writable_copy(self, table_name: str, work_dir: str) -> TableCopy:
        """Copy a table into a working directory."""
        path = f"{work_dir}/{table_name}"
        if table_name == "user_comments":
            append_history(self.history, path)
        else:
            self.table(table_name).write.parquet(path)
        return TableCopy(self.spark, path, _SCHEMAS[table_name])
