"""JDBC access to the stored tables in a standard SQL database, such as PostgreSQL.

Timestamps are transferred as strings and cast inside the database. JDBC would otherwise convert them
using each JVM's time zone, which shifts them or loses the hour of a daylight saving transition.
"""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from hubbub.sources.schemas import TIME

SETTINGS_PREFIX = "spark.hubbub.jdbc."

_ROWS_PER_BATCH = 5000
_MAX_ATTEMPTS = 3


class _TimeCasts(NamedTuple):
    """SQL templates that cast a column from string to timestamp and back."""

    from_text: str
    to_text: str


_STANDARD_CASTS = _TimeCasts("CAST({0} AS TIMESTAMP)", "CAST({0} AS VARCHAR(29))")

# Derby's casts use a Java calendar, which skips some hours and days. Its built-in functions do not.
_DERBY_CASTS = _TimeCasts(
    "TIMESTAMP(CAST({0} AS VARCHAR(29)))",
    "SUBSTR(CHAR({0}), 1, 8) || TRIM(CHAR(DAY({0}))) || ' ' || CHAR(TIME({0})) || SUBSTR(CHAR({0}), 20)",
)


@dataclass(frozen=True)
class Database:
    """Spark's JDBC options for one database, such as ``url``, ``user`` and ``password``.

    The options are excluded from ``repr``, and Spark redacts them in query plans.
    """

    options: Mapping[str, str] = field(repr=False)

    @classmethod
    def from_settings(cls, spark: SparkSession) -> "Database | None":
        """Build a database from the ``spark.hubbub.jdbc.*`` settings, or return None if ``url`` is unset."""
        options = {
            key.removeprefix(SETTINGS_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTINGS_PREFIX)
        }
        return cls(options) if "url" in options else None

    @property
    def time_casts(self) -> _TimeCasts:
        """The timestamp cast templates for this database's SQL dialect."""
        return (
            _DERBY_CASTS
            if self.options["url"].startswith("jdbc:derby:")
            else _STANDARD_CASTS
        )


def write_jdbc(
    df: DataFrame, database: Database, table: str, num_connections: int = 8
) -> None:
    """Atomically append rows to a table, creating it if it does not exist.

    A task whose executor is lost just after it commits is retried and inserts duplicates. Rows are therefore
    written to a staging table, then copied to the target in one statement only if the row count matches.
    """
    spark = df.sparkSession
    expected_count = df.count()
    serialized_df = df.withColumns(
        {c.name: col(c.name).cast("string") for c in df.schema if c.dataType == TIME}
    )
    column_list = ", ".join(f'"{name}"' for name in df.columns)
    select_list = _build_select_list(df.schema, database.time_casts.from_text)
    _insert(df.limit(0), database, table, 1)
    for _ in range(_MAX_ATTEMPTS):
        staging_table = f"staging_{uuid.uuid4().hex}"
        _insert(serialized_df.limit(0), database, staging_table, 1)
        try:
            _insert(serialized_df, database, staging_table, num_connections)
            if (
                _select(
                    spark, database, f'SELECT COUNT(*) AS "size" FROM {staging_table}'
                ).first()[0]
                == expected_count
            ):
                _execute(
                    spark,
                    database,
                    f"INSERT INTO {table} ({column_list}) SELECT {select_list} FROM {staging_table}",
                )
                return
        finally:
            _execute(spark, database, f"DROP TABLE {staging_table}")
    raise RuntimeError(
        f"rows were lost or repeated on the way to {table} {_MAX_ATTEMPTS} times; nothing was appended"
    )


def read_jdbc(
    spark: SparkSession,
    database: Database,
    table: str,
    schema: StructType,
    num_connections: int = 8,
) -> DataFrame:
    """Read a table, in parallel if it has a ``created_utc`` column to partition on."""
    select_list = _build_select_list(schema, database.time_casts.to_text)
    predicates = None
    if num_connections > 1 and "created_utc" in schema.names:
        day_subquery = f'(SELECT CAST(CAST("created_utc" AS DATE) AS CHAR(10)) AS "day" FROM {table}) dated'
        daily_counts = _select(
            spark,
            database,
            f'SELECT "day", COUNT(*) AS "size" FROM {day_subquery} GROUP BY "day"',
        )
        predicates = _build_partition_predicates(
            sorted(daily_counts.dropna().collect()), num_connections
        )
        select_list += ', "created_utc" AS "moment"'
    df = _select(spark, database, f"SELECT {select_list} FROM {table}", predicates)
    return df.select(*(col(column.name).cast(column.dataType) for column in schema))


@contextmanager
def temporary_table(
    spark: SparkSession, database: Database, label: str
) -> Iterator[str]:
    """Yield a unique quoted table name, and drop the table on exit if it was created."""
    name = f"{label}_{uuid.uuid4().hex}"
    try:
        yield quote_identifier(name)
    finally:
        if name in list_tables(spark, database):
            _execute(spark, database, f"DROP TABLE {quote_identifier(name)}")


def list_tables(spark: SparkSession, database: Database) -> set[str]:
    """Return the table names in the connection's current schema, exactly as the database stores them."""
    table_names = set()
    with _connect(spark, database) as connection:
        result_set = connection.getMetaData().getTables(
            None, connection.getSchema(), "%", None
        )
        while result_set.next():
            table_names.add(result_set.getString("TABLE_NAME"))
    return table_names


def quote_identifier(name: str) -> str:
    """Quote a name as a SQL identifier, escaping any embedded double quotes."""
    return '"' + name.replace('"', '""') + '"'


def _build_partition_predicates(
    daily_counts: list[tuple[str, int]], num_partitions: int
) -> list[str] | None:
    """Build predicates that split all rows into similarly sized partitions on day boundaries.

    Equal-width time ranges would be skewed, as a few outlier dates would leave most readers idle.
    """
    total_rows = sum(row_count for _, row_count in daily_counts)
    boundaries, cumulative_rows = [], 0
    for day, row_count in daily_counts:
        if cumulative_rows * num_partitions >= total_rows * (len(boundaries) + 1):
            boundaries.append(f"'{day} 00:00:00'")
        cumulative_rows += row_count
    if not boundaries:
        return None
    return [
        f'"moment" IS NULL OR "moment" < {boundaries[0]}',
        *(
            f'"moment" >= {lower} AND "moment" < {upper}'
            for lower, upper in pairwise(boundaries)
        ),
        f'"moment" >= {boundaries[-1]}',
    ]


def _build_select_list(schema: StructType, time_cast: str) -> str:
    templates = {TIME: time_cast + " AS {0}"}
    return ", ".join(
        templates.get(column.dataType, "{0}").format(f'"{column.name}"')
        for column in schema
    )


def _insert(
    df: DataFrame, database: Database, table: str, num_connections: int
) -> None:
    options = {
        "batchsize": _ROWS_PER_BATCH,
        **database.options,
        "dbtable": table,
        "numPartitions": num_connections,
    }
    df.write.format("jdbc").options(**options).mode("append").save()


def _select(
    spark: SparkSession,
    database: Database,
    query: str,
    predicates: list[str] | None = None,
) -> DataFrame:
    properties = {"fetchsize": str(_ROWS_PER_BATCH), **database.options}
    return spark.read.jdbc(
        properties.pop("url"),
        f"({query}) chosen",
        predicates=predicates,
        properties=properties,
    )


def _execute(spark: SparkSession, database: Database, statement: str) -> None:
    with _connect(spark, database) as connection:
        connection.createStatement().executeUpdate(statement)


def _connect(spark: SparkSession, database: Database) -> closing:
    properties = spark._jvm.java.util.Properties()
    for key, value in database.options.items():
        properties.setProperty(key, value)
    return closing(
        spark._jvm.java.sql.DriverManager.getConnection(
            database.options["url"], properties
        )
    )
