"""PageRank over a weighted edge table, by distributed power iteration.

Each iteration is two joins and a grouped sum: every node sends its rank along
its out-edges in proportion to their weights, the rank of nodes without
out-edges (dangling) is spread evenly over all nodes, and a uniform teleport
share ``(1 - damping) / N`` is added.  The ranks of every iteration are
written below the shared checkpoint folder, which cuts the lineage, keeps the
plan the same size at every step and gives the convergence check (every few
iterations) a stable input; ranks that no check needs any more are deleted.  Join strategies are left to adaptive
execution, which broadcasts the rank table only when its measured size allows.
"""

from __future__ import annotations

from itertools import count as count_up

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linewise.operators.materialize import Versions, materialize


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-10,
    check_every: int = 10,
) -> DataFrame:
    """Ranks (``node, rank``, summing to 1) of the graph ``src, dst, weight``.

    Iterates until the total absolute change over ``check_every``
    iterations is below ``tolerance``; with ``damping`` below 1 it always gets there.
    """
    weighted = edges.groupBy("src", "dst").agg(F.sum("weight").cast("double").alias("weight"))
    out_weight = weighted.groupBy("src").agg(F.sum("weight").alias("_out"))
    links = materialize(
        weighted.join(out_weight, "src").select("src", "dst", (F.col("weight") / F.col("_out")).alias("p")),
        "pagerank-links",
    )
    ends = links.select(F.col("src").alias("node"), F.lit(False).alias("dangling")).union(
        links.select(F.col("dst").alias("node"), F.lit(True).alias("dangling"))
    )
    nodes = materialize(ends.groupBy("node").agg(F.bool_and("dangling").alias("dangling")), "pagerank-nodes")
    count = nodes.agg(F.count(F.lit(1)).cast("double").alias("_n"))
    # one-row table: a bounded broadcast
    ranks = nodes.crossJoin(F.broadcast(count)).select("node", "dangling", (F.lit(1.0) / F.col("_n")).alias("rank"))
    versions = Versions(edges.sparkSession, "pagerank-ranks", keep=check_every + 1)
    ranks = versions.add(ranks)

    def step(current: DataFrame) -> DataFrame:
        sent = (
            links.join(current.select(F.col("node").alias("src"), "rank"), "src")
            .groupBy("dst")
            .agg(F.sum(F.col("rank") * F.col("p")).alias("_in"))
        )
        dangling = current.where("dangling").agg(F.coalesce(F.sum("rank"), F.lit(0.0)).alias("_dangling"))
        teleport = F.lit(1.0 - damping) / F.col("_n")
        spread = F.lit(damping) * F.col("_dangling") / F.col("_n")
        return (
            nodes.join(sent.withColumnRenamed("dst", "node"), "node", "left")
            # one-row tables: bounded broadcasts
            .crossJoin(F.broadcast(count))
            .crossJoin(F.broadcast(dangling))
            .select("node", "dangling", (teleport + spread + F.lit(damping) * F.coalesce(F.col("_in"), F.lit(0.0))).alias("rank"))
        )

    previous = ranks
    for done in count_up(1):
        # Written every iteration: each step reads the ranks twice, so an
        # unwritten chain of steps would grow the plan exponentially.
        ranks = versions.add(step(ranks))
        if done % check_every:
            continue
        change = (
            ranks.join(previous.select("node", F.col("rank").alias("_before")), "node")
            .agg(F.sum(F.abs(F.col("rank") - F.col("_before"))))
            .first()[0]
        )
        if change is None or change < tolerance:
            return ranks.select("node", "rank")
        previous = ranks
