"""Connected components of very large link tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollpulse.llm.common import freeze


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) of every node in ``links`` (``src``, ``dst``: long).

    Rounds of two steps turn every component into a star around its smallest node: first each
    node ties its greater neighbours to its smallest one, then the smaller ones. Each round
    only groups and joins, and its links are written once, so no component is gathered in a
    task and a lost executor costs one round's work. Repeated links and loops do no harm.
    """
    def tidy(pairs: DataFrame) -> DataFrame:
        return (pairs.where("src != dst").select(F.greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low")).distinct())

    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(20,0)"))).first())

    stars = freeze(tidy(links), "component-links")
    before, now = None, state(stars)
    while now != before and now[0]:
        ways = stars.select(F.col("high").alias("node"), F.col("low").alias("other")).union(stars.select("low", "high"))
        lowest = ways.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("lowest"))
        greater = tidy(ways.where("other > node").join(lowest, "node").select(F.col("other").alias("src"), F.col("lowest").alias("dst")))
        lowest = greater.groupBy("high").agg(F.min("low").alias("lowest"))
        smaller = greater.join(lowest, "high")
        stars = freeze(tidy(smaller.select(F.explode(F.array(F.struct(F.col("high").alias("src"), F.col("lowest").alias("dst")),
                                                             F.struct(F.col("low").alias("src"), F.col("lowest").alias("dst")))).alias("s"))
                            .select("s.*")), "component-links")
        before, now = now, state(stars)
    return stars.select(F.col("high").alias("node"), F.col("low").alias("component")).union(stars.select("low", "low").distinct())
