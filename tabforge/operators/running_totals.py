"""Totals over all smaller values of a column, without sorting everything in one task."""

from __future__ import annotations

from collections.abc import Sequence
from math import inf, isfinite

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def totals_below(rows: DataFrame, order: str, values: Sequence[str], groups: Sequence[str] = (),
                 ranges: int = 1000) -> DataFrame:
    """``rows`` with, for each of ``values``, ``below_<name>``: its sum over the rows of the same
    group that are smaller in the double ``order``; and with ``previous``, the next smaller one.

    A group holds each ``order`` once. Nulls come first and NaN last. The column is cut into
    ranges at approximate quantiles, so they hold about as many rows each, however the values
    lie. Running sums inside a range are added to the totals of the ranges before it. ``rows``
    is read several times.
    """
    groups = list(groups)
    steps = [i / ranges for i in range(1, ranges)]
    edges = {e for e in rows.approxQuantile(order, steps, 0.5 / ranges) if isfinite(e)}
    cut = Bucketizer(splits=[-inf, *sorted(edges), inf], inputCol=order, outputCol="_range",
                     handleInvalid="keep").transform(rows).fillna(-1.0, ["_range"])
    earlier = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy(*groups, "_range").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    before = (cut.groupBy(*groups, "_range").agg(F.max(order).alias("_top"),
                                                 *[F.sum(v).alias(v) for v in values])
              .select(*groups, "_range", F.last("_top", ignorenulls=True).over(earlier).alias("_top"),
                      *[F.sum(v).over(earlier).alias(f"_to_{v}") for v in values]))
    total = lambda v: (F.coalesce(f"_to_{v}", F.lit(0)) + F.coalesce(F.sum(v).over(inside), F.lit(0)))
    return cut.join(before, [*groups, "_range"]).select(
        *rows.columns, *[total(v).alias(f"below_{v}") for v in values],
        F.coalesce(F.last(order, ignorenulls=True).over(inside), "_top").alias("previous"))
