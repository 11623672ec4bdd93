"""Connected components of a link table, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links(a, b)``; component is the smallest node.

    Each round maps every node to the neighbour, itself included, that comes
    first in a random order, and rewrites the links between the chosen nodes.
    At least about half of the nodes of a component vanish per round, so the
    rounds grow with the logarithm of the largest component. Every round is
    stored, and a node with very many links is split by adaptive execution.
    Node numbers compress so well that a stored table of millions of links looks
    small enough to broadcast; the merge hints keep it out of the driver's memory.
    """
    links = stored(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                   .distinct(), "links")
    steps = []
    while not links.isEmpty():
        both = links.select(F.explode(F.array(
            F.struct(F.col("a").alias("node"), F.col("b").alias("other")),
            F.struct(F.col("b").alias("node"), F.col("a").alias("other")),
            F.struct(F.col("a").alias("node"), F.col("a").alias("other")),
            F.struct(F.col("b").alias("node"), F.col("b").alias("other")))).alias("x")).select("x.*")
        order = F.struct(F.xxhash64("other", F.lit(len(steps))), F.col("other"))
        step = stored(both.groupBy("node").agg(F.min(order)["other"].alias("target")), "targets")
        steps.append(step)
        links = stored(
            links.join(step.select(F.col("node").alias("a"), F.col("target").alias("ta")).hint("merge"), "a")
            .join(step.select(F.col("node").alias("b"), F.col("target").alias("tb")).hint("merge"), "b")
            .where("ta <> tb")
            .select(F.least("ta", "tb").alias("a"), F.greatest("ta", "tb").alias("b")).distinct(), "links")
    if not steps:
        return links.select(F.col("a").alias("node"), F.col("a").alias("component"))
    roots = steps[-1].select("node", F.col("target").alias("root"))
    for step in reversed(steps[:-1]):
        later = stored(roots, "roots").withColumnRenamed("node", "target")
        roots = (step.join(later.hint("merge"), "target", "left")
                 .select("node", F.coalesce("root", "target").alias("root")))
    roots = stored(roots, "roots")
    smallest = stored(roots.groupBy("root").agg(F.min("node").alias("component")), "components")
    return roots.join(smallest.hint("merge"), "root").select("node", "component")
