"""Top-k per window: number items 1..k with a deterministic tie-break."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def rank_within_window(counts: DataFrame, k: int | None = 10, ascending: bool = False,
                       partition: tuple[str, ...] = ("window_start",),
                       value: str = "n", item: str = "item") -> DataFrame:
    """Add ``rank`` 1, 2, 3... per window by ``value`` then ``item`` (code point order).

    Ties never share a rank.  The filter sits right on the bare
    ``row_number`` so Spark plans a WindowGroupLimit on both sides of the
    shuffle: each task keeps only its k best rows per window before they move.
    """
    order = F.col(value).asc() if ascending else F.col(value).desc()
    w = Window.partitionBy(*partition).orderBy(order, F.col(item).asc())
    ranked = counts.withColumn("rank", F.row_number().over(w))
    if k is not None:
        ranked = ranked.filter(F.col("rank") <= k)
    return ranked.withColumn("rank", F.col("rank").cast("bigint"))
