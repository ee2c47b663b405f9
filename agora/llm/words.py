"""Shared conventions of the corpus operators: what a word is, and Arrow batch mapping."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# A word is a run of characters other than the space and the ASCII control blanks
# \t \n \v \f \r: exactly what Python's ``bytes.split()`` gives for UTF-8 text.
BLANKS = r"[\x20\x09-\x0D]+"
ROWS = 500

# A term is a run of ASCII letters, digits and characters beyond ASCII. In UTF-8 these are
# the bytes kept here; all others become spaces. Only A-Z are lower-cased.
_TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def terms(text: bytes) -> list[bytes]:
    """Lower-case terms of a UTF-8 text, in order, without the marks between them."""
    return text.translate(_TERM_BYTES).split()


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table of a snapshot folder: document id and whole text."""
    return spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")


def word_list(text: Column) -> Column:
    """Words of a text as an array; null and blank texts have none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BLANKS), "")


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use it several times in ``body``.

    Inside lambda functions a shared expression would otherwise be evaluated again
    for every array element.
    """
    return F.transform(F.array(value), body)[0]


def map_columns(df: DataFrame, build: Callable[[], Callable[[pa.RecordBatch], pa.RecordBatch | None]],
                schema: StructType | str) -> DataFrame:
    """Apply a function to every Arrow batch of ``df``.

    ``build`` runs once per task and returns the batch function, so that models and
    caches are made once. It gets at most ``ROWS`` rows at a time, which bounds memory
    when texts are long, and may return None for "no rows".
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = build()
        for batch in batches:
            for k in range(0, batch.num_rows, ROWS):
                out = step(batch.slice(k, ROWS))
                if out is not None and out.num_rows:
                    yield out

    return df.mapInArrow(run, schema)
