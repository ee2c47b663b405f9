"""Relational database tables as DataFrames (JDBC).

Reads can be split into parallel range scans on a numeric column; writes
replace or append a table. The JDBC driver jar must be on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, table_or_query: str,
              partition_column: str | None = None, lower: int | None = None,
              upper: int | None = None, partitions: int | None = None,
              properties: dict | None = None) -> DataFrame:
    """Scan a table, or a subquery evaluated by the database.

    ``table_or_query`` starting with SELECT is sent as a query. With a
    partition column, bounds and a partition count, Spark issues that many
    range queries in parallel instead of one single-connection scan.
    """
    reader = spark.read.format("jdbc").option("url", url)
    text = table_or_query.strip()
    if text.lower().startswith("select"):
        reader = reader.option("dbtable", f"({text}) AS q")
    else:
        reader = reader.option("dbtable", text)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                        .option("lowerBound", str(lower)).option("upperBound", str(upper))
                        .option("numPartitions", str(partitions)))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "overwrite",
               properties: dict | None = None) -> None:
    """Replace (``overwrite``, truncating to keep the table's DDL) or append a table."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).mode(mode)
    if mode == "overwrite":
        writer = writer.option("truncate", "true")
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()
