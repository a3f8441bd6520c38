"""The co-purchase graph: connected components and weighted PageRank.

Nodes are stock codes, undirected edges the code pairs bought together in at
least ``min_count`` baskets.  Both algorithms iterate joins and aggregations
on DataFrames; each iteration's state is checkpointed to
``spark.checkpoint.dir`` so lineage stays short and a lost executor
recomputes one iteration at most.  The number of iterations is bounded by the
graph (its diameter, or PageRank's convergence), not by the data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.baskets import market_basket_lift
from tillroll.session import ensure_checkpoint_dir


def copurchase_edges(sales: DataFrame, min_count: int = 20) -> DataFrame:
    """Undirected weighted edges (``src``, ``dst``, ``weight``), each listed in both directions."""
    both = F.expr("stack(2, Item_A_Code, Item_B_Code, PairCount, Item_B_Code, Item_A_Code, PairCount) as (src, dst, weight)")
    return market_basket_lift(sales, min_count).select(both)


def connected_components(edges: DataFrame, max_iterations: int = 1000) -> DataFrame:
    """Label every node with the smallest node of its component (min-label propagation).

    Each round gives every node the smallest label among itself and its
    neighbours; it stops when no label changes.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    links = edges.select("src", "dst").checkpoint()
    labels = links.groupBy("src").agg(F.least(F.col("src"), F.min("dst")).alias("label")).withColumnRenamed("src", "node")
    labels = labels.checkpoint()
    for _ in range(max_iterations):
        spread = links.join(labels.withColumnRenamed("node", "dst"), "dst").groupBy("src").agg(F.min("label").alias("nb"))
        updated = (
            labels.join(spread.withColumnRenamed("src", "node"), "node", "left")
            .select("node", F.least("label", F.coalesce("nb", "label")).alias("label"), (F.col("nb") < F.col("label")).alias("moved"))
            .checkpoint()
        )
        moved = updated.where(F.col("moved")).limit(1).count()
        labels = updated.select("node", "label")
        if moved == 0:
            return labels
    raise RuntimeError(f"the components are not complete after {max_iterations} iterations")


def product_graph_components(sales: DataFrame, min_count: int = 20) -> DataFrame:
    """Connected clusters of codes: ``ComponentId`` is the smallest code, with the cluster size."""
    labels = connected_components(copurchase_edges(sales, min_count))
    sizes = labels.groupBy("label").agg(F.count("*").alias("ComponentSize"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("StockCode"), F.col("label").alias("ComponentId"), "ComponentSize"
    )


def weighted_pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-10,
    max_iterations: int = 1000,
    checkpoint_every: int = 10,
) -> DataFrame:
    """PageRank where a node passes its rank to neighbours in proportion to edge weight.

    Each iteration reads the previous ranks once (joined onto the fixed node
    table), so the plan grows linearly; every ``checkpoint_every`` iterations
    the ranks are checkpointed and compared with the previous checkpoint, and
    the loop stops once the total absolute change is below ``tolerance``.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    edges = edges.checkpoint()
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("total"))
    shares = edges.join(out_weight, "src").select("src", "dst", (F.col("weight") / F.col("total")).alias("share")).checkpoint()
    nodes = shares.select(F.col("src").alias("node")).distinct().checkpoint()
    v = nodes.count()
    if v == 0:
        return spark.createDataFrame([], "node string, rank double")
    ranks = nodes.select("node", F.lit(1.0 / v).alias("rank")).checkpoint()
    settled = ranks
    for i in range(1, max_iterations + 1):
        incoming = (
            shares.join(ranks.withColumnRenamed("node", "src"), "src")
            .groupBy("dst")
            .agg(F.sum(F.col("rank") * F.col("share")).alias("inflow"))
            .withColumnRenamed("dst", "node")
        )
        ranks = nodes.join(incoming, "node", "left").select(
            "node", (F.lit((1 - damping) / v) + F.lit(damping) * F.coalesce("inflow", F.lit(0.0))).alias("rank")
        )
        if i % checkpoint_every == 0:
            ranks = ranks.checkpoint()
            change = (
                ranks.join(settled.withColumnRenamed("rank", "old"), "node")
                .agg(F.sum(F.abs(F.col("rank") - F.col("old"))))
                .first()[0]
            )
            settled = ranks
            if change is None or change < tolerance:
                return ranks
    raise RuntimeError(f"the ranks have not settled after {max_iterations} iterations")


def product_pagerank(sales: DataFrame, min_count: int = 20) -> DataFrame:
    """Importance of each code in the weighted co-purchase graph."""
    return weighted_pagerank(copurchase_edges(sales, min_count)).select(
        F.col("node").alias("StockCode"), F.col("rank").alias("Rank")
    )
