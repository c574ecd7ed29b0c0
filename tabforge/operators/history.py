"""What was known about a key up to a point in time, as running totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def totals_before(rows: DataFrame, events: DataFrame, key: str, at: str, values: list[str],
                  range_seconds: int = 86_400) -> DataFrame:
    """``rows`` with the sum of each of ``values`` over the ``events`` with the same ``key``
    whose time ``at`` lies strictly before the row's own.

    Time is cut into ranges. A row gets the totals of all earlier ranges, added up over one
    figure per key and range, plus a running sum inside its own range. So a key with very many
    rows spreads over as many tasks as it has ranges. A row with a null key or time has totals
    of zero, and such events count for nothing.
    """
    micros = F.unix_micros(F.col(at).cast("timestamp"))

    def timed(df: DataFrame) -> DataFrame:
        return (df.withColumn("_at", micros)
                .withColumn("_range", F.floor(F.col("_at") / (range_seconds * 1_000_000))))

    known = F.col(key).isNotNull() & F.col(at).isNotNull()
    # Events of the same moment are one figure before anything is shuffled by key.
    sums = (timed(events.where(known)).groupBy(key, "_range", "_at")
            .agg(*[F.sum(v).alias(v) for v in values]))
    rows = timed(rows).withColumn("_row", F.struct(*rows.columns))
    asked = rows.where(known).select(key, "_range", "_at", "_row")
    inside = Window.partitionBy(key, "_range").orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    running = (asked.unionByName(sums, allowMissingColumns=True)
               .select("*", *[F.sum(v).over(inside).alias(f"_in_{v}") for v in values])
               .where("_row is not null"))

    earlier = Window.partitionBy(key).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    by_range = (asked.select(key, "_range").distinct().unionByName(
        sums.select(key, "_range", *values), allowMissingColumns=True)
        .groupBy(key, "_range").agg(*[F.sum(v).alias(v) for v in values])
        .select(key, "_range", *[F.sum(v).over(earlier).alias(f"_to_{v}") for v in values]))
    total = running.join(by_range, [key, "_range"]).select(
        "_row.*", *[(F.coalesce(f"_to_{v}", F.lit(0)) + F.coalesce(f"_in_{v}", F.lit(0))).alias(v)
                    for v in values])
    return total.unionByName(rows.where(~known).select("_row.*", *[F.lit(0).alias(v) for v in values]))
