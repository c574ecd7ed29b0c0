"""Lines of text files with their place in the file."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FILE, BLOCK = "_metadata.file_path", "_metadata.file_block_start"


def numbered_lines(texts: DataFrame) -> DataFrame:
    """(file, line_no, line) from ``texts``, text files as Spark reads them, unfiltered.

    Large files are read in blocks by several tasks. A task gives the rows of a block rising
    ids without gaps, so a line's number is its distance from the block's first row plus the
    lines of all blocks before; only one row per block is needed to know both.
    """
    rows = texts.select(F.col(FILE).alias("file"), F.col(BLOCK).alias("block"),
                        F.col("value").alias("line"), F.monotonically_increasing_id().alias("row"))
    blocks = rows.groupBy("file", "block").agg(F.min("row").alias("first"),
                                               F.count(F.lit(1)).alias("lines"))
    earlier = (Window.partitionBy("file").orderBy("block")
               .rowsBetween(Window.unboundedPreceding, -1))
    before = F.coalesce(F.sum("lines").over(earlier), F.lit(0))
    starts = blocks.select("file", "block", (before + 1 - F.col("first")).alias("shift"))
    return rows.join(starts, ["file", "block"]).select(
        "file", (F.col("row") + F.col("shift")).cast("int").alias("line_no"), "line")
