"""A set of tables that changes as a whole.

Jobs that build on each other's results work on one store. Its manifest names the folders
that make up each table. A job writes new folders, which nobody reads yet, and then one new
manifest: from that moment all its tables are the current ones. A job that breaks off
before leaves the tables as they were. Folders are never changed, so whoever reads an
earlier version goes on undisturbed.

The manifest also holds marks: whole numbers that change together with the tables, such as
the last batch a stream has stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.sources.sinks import fresh_location, path_exists, publish
from agora.sources.tables import SCHEMAS, Tables, conform, table_path

_MANIFEST = "version bigint, tables map<string,array<string>>, marks map<string,bigint>"


class TablesChanged(RuntimeError):
    """Another job has committed since this one began."""


def _publish(spark: SparkSession, root: str, version: int, tables: dict[str, list[str]], marks: dict[str, int]) -> bool:
    """Make a manifest the given version; False if there is one already."""
    draft = fresh_location(spark, "draft", root)
    spark.createDataFrame([(version, tables, marks)], _MANIFEST).coalesce(1).write.json(draft)
    return publish(spark, draft, _version_path(root, version))


def _version_path(root: str, version: int) -> str:
    return f"{root}/versions/{version:012d}"


class StoredTables(Tables):
    """The tables of one version, by name."""

    def __init__(self, spark: SparkSession, root: str, version: int, paths: dict[str, list[str]], marks: dict[str, int]):
        super().__init__(spark, root)
        self.version, self.paths, self.marks = version, dict(paths), dict(marks)

    def _load(self, name: str) -> DataFrame:
        schema, paths = SCHEMAS.get(name), self.paths.get(name, [])
        if schema is None:
            if not paths:
                raise KeyError(f"the store has no table {name}")
            return self.spark.read.parquet(*paths)
        if not paths:
            return self.spark.createDataFrame([], schema)
        # The first folder may come from another writer; what was appended has the declared types.
        first = conform(self.spark.read.parquet(paths[0]), schema)
        return first.unionAll(self.spark.read.schema(schema).parquet(*paths[1:])) if paths[1:] else first


class Changes(StoredTables):
    """Tables being changed: reads see the changes at once, others only after ``commit``."""

    def _write(self, name: str, df: DataFrame) -> str:
        path = fresh_location(self.spark, name, self.base)
        (conform(df, SCHEMAS[name]) if name in SCHEMAS else df).write.parquet(path)
        self._cache.pop(name, None)
        return path

    def put(self, name: str, df: DataFrame) -> DataFrame:
        """Replace a table, which ``df`` may be made from."""
        self.paths[name] = [self._write(name, df)]
        self.marks = {mark: n for mark, n in self.marks.items() if not mark.startswith(f"{name}.")}
        return self[name]

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Add rows to a table, or begin it; returns the new rows as stored."""
        path = self._write(name, df)
        self.paths[name] = [*self.paths.get(name, []), path]
        return self.spark.read.parquet(path)

    def largest(self, name: str, column: str) -> int:
        """Largest value of an id column, or 0. It is kept as a mark, so only folders added since are read."""
        top, folders = f"{name}.{column}", f"{name}.{column} folders"
        done = self.marks.get(folders, 0)
        for path in self.paths.get(name, [])[done:]:
            value = self.spark.read.parquet(path).agg(F.max(column)).first()[0]
            done += 1
            self.marks |= {top: max(self.marks.get(top, 0), value or 0), folders: done}
        return self.marks.get(top, 0)

    def commit(self) -> None:
        """Make the changes the current version.

        Raises ``TablesChanged`` if another job has committed since this one began, however
        close together the two are. Then nothing is changed, and the job can run again.
        """
        if not _publish(self.spark, self.base, self.version + 1, self.paths, self.marks):
            raise TablesChanged("the tables have changed since this job began; run it again")
        self.version += 1


class TableStore:
    """A store in the folder ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    @classmethod
    def open(cls, spark: SparkSession, root: str, base: str) -> TableStore:
        """The store in ``root``; a new one starts with the tables of the snapshot folder ``base``, which stay there."""
        store = cls(spark, root)
        if not path_exists(spark, _version_path(store.root, 0)):
            given = {name: [table_path(base, name)] for name in SCHEMAS if path_exists(spark, table_path(base, name))}
            _publish(spark, store.root, 0, given, {})  # or another job has just done so
        return store

    def _latest(self) -> tuple[int, dict[str, list[str]], dict[str, int]]:
        found = (self.spark.read.schema(_MANIFEST).json(f"{self.root}/versions/*")
                 .orderBy(F.desc("version")).limit(1).collect())
        if not found:
            raise RuntimeError(f"{self.root} holds no complete version")
        return found[0].version, found[0].tables, found[0].marks or {}

    def current(self) -> StoredTables:
        return StoredTables(self.spark, self.root, *self._latest())

    def begin(self) -> Changes:
        return Changes(self.spark, self.root, *self._latest())
