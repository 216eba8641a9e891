"""Connected components over links, in Spark and inside one block of rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import checkpoint_dir


def smallest_labels(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For nodes 0..n-1 linked by (a[i], b[i]): the smallest node that each one reaches."""
    label = np.arange(n)
    while len(a):
        low = np.minimum(label[a], label[b])
        new = label.copy()
        for ends in (a, b, label[a], label[b]):
            np.minimum.at(new, ends, low)
        new = new[new]
        if np.array_equal(new, label):
            break
        label = new
    return label


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """One row (node, component) per linked node; the component is its smallest reachable id.

    Alternates two rewrites until nothing changes: every node hands its larger
    neighbours, then its smaller ones, to the smallest id it knows.  The number
    of rounds grows with the logarithm of a component's size.  Each round is
    checkpointed in the session's shared folder, so a lost executor costs no
    more than the round at hand.  Loops and links with a null end are ignored.
    """
    checkpoint_dir(links.sparkSession)
    child, parent = F.greatest(a, b), F.least(a, b)
    known = links.where(f"`{a}` != `{b}`").select(child.alias("u"), parent.alias("v")).distinct().checkpoint()
    before = None
    while (state := _state(known)) != before:
        before = state
        both = known.union(known.select(F.col("v").alias("u"), F.col("u").alias("v")))
        known = _hooked(both, both.where("v > u")).distinct()
        known = _hooked(known, known.union(known.select("u", F.col("u").alias("v")))).where("u > v").distinct().checkpoint()
    return known.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        known.select("v", "v").distinct())


def _hooked(neighbours: DataFrame, moved: DataFrame) -> DataFrame:
    """Link each row's v in `moved` to the smallest of its u and u's neighbours."""
    lowest = neighbours.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return moved.join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first())
