"""Connected components of a graph that is spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from cardledger.llm.working import stored


def _towards_smaller(links: DataFrame) -> DataFrame:
    """Each link once, from its larger end `node` to its smaller end `hub`."""
    ends = links.toDF("a", "b").where("a <> b")
    return ends.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("hub")).distinct()


def _relink(links: DataFrame) -> DataFrame:
    """One large-star and one small-star step: nodes move towards the smallest node they know."""
    both = links.select(F.col("hub").alias("centre"), F.col("node").alias("other")).union(
        links.select(F.col("node").alias("centre"), F.col("hub").alias("other")))
    nearest = both.groupBy("centre").agg(F.least(F.min("other"), F.col("centre")).alias("smallest"))
    large = (links.join(nearest, links.hub == nearest.centre)
             .select("node", F.col("smallest").alias("hub")).distinct())
    lowest = large.groupBy("node").agg(F.min("hub").alias("smallest"))
    small = large.join(lowest, "node").select(F.explode(F.array(
        F.struct("node", F.col("smallest").alias("hub")),
        F.struct(F.col("hub").alias("node"), F.col("smallest").alias("hub")))).alias("link"))
    return small.select("link.*").where("node <> hub").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node it can reach.

    `links` has two columns of one orderable type. The result has `node` and
    `component`, with one row for each node that is not itself the smallest of its
    component. The number of steps grows with the logarithm of the longest chain.
    No links give an empty result, and links from a node to itself are ignored.
    """
    links = stored(_towards_smaller(links), "links")
    while True:
        hubs = links.select(F.col("hub").alias("node")).distinct()
        unsettled = links.join(hubs, "node", "left_semi").select("node").union(
            links.groupBy("node").count().where("count > 1").select("node"))
        if unsettled.isEmpty():
            return links.select("node", F.col("hub").alias("component"))
        links = stored(_relink(links), "links")
