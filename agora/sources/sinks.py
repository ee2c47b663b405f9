"""Result-table sinks.

Every write goes to a new folder of Parquet files, ``<target>/<name>-<run>``, so that no
job changes what an earlier result still reads. ``target`` defaults to
``spark.sql.warehouse.dir``, the session's shared output location. Run names sort by time.
"""

from __future__ import annotations

import threading
import uuid
from datetime import datetime, timezone

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

# Some local file systems look for the target and rename in two steps.
_renames = threading.Lock()


def _strip_scheme(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def result_location(spark: SparkSession, name: str, target: str | None = None) -> str:
    if target:
        return f"{target.rstrip('/')}/{name}"
    warehouse = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
    return f"{_strip_scheme(warehouse).rstrip('/')}/{name}"


def fresh_location(spark: SparkSession, name: str, target: str | None = None) -> str:
    """A folder of table ``name`` that no run has used yet."""
    run = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    return f"{result_location(spark, name, target)}-{run}"


def write_table(df: DataFrame, name: str, target: str | None = None) -> DataFrame:
    """Write ``df`` as a new version of table ``name`` and return it re-read."""
    spark = df.sparkSession
    path = fresh_location(spark, name, target)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    place = jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)


def publish(spark: SparkSession, source: str, target: str) -> bool:
    """Give folder ``source`` the name ``target``; False, with nothing changed, if that name is taken.

    Of several jobs that try the same name at once, one succeeds, provided that the file
    system renames in one step, as HDFS does.
    """
    jvm = spark.sparkContext._jvm
    old, new = jvm.org.apache.hadoop.fs.Path(source), jvm.org.apache.hadoop.fs.Path(target)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    new.getFileSystem(conf).mkdirs(new.getParent())
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(new.getFileSystem(conf).getUri(), conf)
    options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
    with _renames:
        try:
            files.rename(old, new, options)
        except Py4JJavaError as error:
            if "FileAlreadyExistsException" in error.java_exception.getClass().getName():
                return False
            raise
    return True
