"""Values carried along an order, for keys of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agora.operators.iterate import cut_lineage


def with_earlier(df: DataFrame, keys: Sequence[str], order: str, piece: Column, last: Sequence[str] = (),
                 total: Sequence[str] = ()) -> DataFrame:
    """Add to every row what the rows before it hold, among those with the same keys.

    ``last`` columns give the last value that is not null, ``total`` columns the sum, each
    as ``<name>_before``; null if no earlier row has a value. Rows with a null key are left out.

    ``piece`` must never decrease along ``order``. Each piece of a key is sorted on its own
    and then takes up what the key's earlier pieces leave, so a key that holds a large
    share of all rows is dealt over many tasks. The rows are stored first, as both passes read them.
    """
    columns = [*last, *total]
    cut = cut_lineage(df.withColumn("_piece", piece))
    left = cut.groupBy(*keys, "_piece").agg(
        *[F.max_by(c, F.when(F.col(c).isNotNull(), F.col(order))).alias(c) for c in last],
        *[F.sum(c).alias(c) for c in total])
    pieces_before = Window.partitionBy(*keys).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    rows_before = Window.partitionBy(*keys, "_piece").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)

    def carried(window, suffix: str) -> list[Column]:
        return ([F.last(c, ignorenulls=True).over(window).alias(c + suffix) for c in last]
                + [F.sum(c).over(window).alias(c + suffix) for c in total])

    outer = left.select(*keys, "_piece", *carried(pieces_before, "_outer"))
    inner = cut.select("*", *carried(rows_before, "_inner"))

    def merged(c: str) -> Column:
        near, far = F.col(c + "_inner"), F.col(c + "_outer")
        return F.coalesce(near, far) if c in last else F.coalesce(near + far, near, far)

    return (inner.join(outer, [*keys, "_piece"])
            .select(*df.columns, *[merged(c).alias(c + "_before") for c in columns]))
