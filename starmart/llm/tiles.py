"""Deal the rows of each key to tiles of bounded size in which every two of them meet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tiled(rows: DataFrame, keys: list[str], by: str, size: int) -> DataFrame:
    """Add `part`, `tile_a` and `tile_b` to the rows whose key occurs more than once.

    A key with up to `size` rows is one tile (0, 0).  A larger one is cut by a
    hash of column `by` into parts of about `size` rows, and each row goes to
    every tile that pairs its part with another part or with itself.  Two rows
    of different parts meet in one tile (their two parts); rows of one part
    meet as pairs to compare in the tile (part, part) only.
    """
    counts = rows.groupBy(*keys).agg(F.count("*").alias("_rows")).where("_rows > 1")
    parts = F.ceil(F.col("_rows") / size).cast("int")
    return (rows.join(counts, keys)
            .withColumn("part", F.pmod(F.xxhash64(by), parts).cast("int"))
            .withColumn("_other", F.explode(F.sequence(F.lit(0), parts - 1)))
            .withColumn("tile_a", F.least("part", "_other"))
            .withColumn("tile_b", F.greatest("part", "_other"))
            .drop("_rows", "_other"))
