"""Connected components of a graph whose links are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftsync.session import new_run_dir


def _written(links: DataFrame, folder: str) -> DataFrame:
    links.write.parquet(folder)
    return links.sparkSession.read.parquet(folder)


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); component is the least node reached.

    Alternates two steps until the links are stars: every node hands its larger
    neighbours to its least neighbour, then its smaller neighbours to the least
    one.  Each step is one aggregate and one join, and its parts are written to
    the shared work folder, so a lost executor costs no earlier step, and the
    links of a node that most others point to can be split over tasks.  A loop
    or a null end is ignored; no links give no rows.
    """
    root = new_run_dir(links.sparkSession, "components")
    edges = _written(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), f"{root}/0"
    )
    summary, turn = None, 0
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        turn += 1
        least = _written(both.groupBy("a").agg(F.least("a", F.min("b")).alias("m")), f"{root}/{turn}-least")
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        large = _written(large, f"{root}/{turn}-large")
        least = _written(large.groupBy("a").agg(F.min("b").alias("m")), f"{root}/{turn}-small")
        small = large.join(least, "a")
        edges = small.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least).distinct()
        edges = _written(edges, f"{root}/{turn}")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == summary:
            break
        summary = now
    roots = edges.select("b").distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots.select("b", "b"))
