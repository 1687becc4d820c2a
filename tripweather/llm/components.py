"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripweather.session import checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each id of the columns ``a`` and ``b`` can reach, as ``component``.

    Every id points to its smallest neighbour, which makes a forest, and then to
    the root of its tree.  The links between trees are kept as links between
    their roots, each once, and the same is done with those until none is left.
    So redundant links go after one round.  Every round is written to the
    checkpoint folder.  An empty table has no components.
    """
    checkpoint_dir(links.sparkSession)
    # Larger ids point to smaller ones; a link to itself only says that the id exists.
    left = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    roots = left.select(F.explode(F.array("a", "b")).alias("id")).distinct().select("id", F.col("id").alias("component")).checkpoint()
    left = left.where("a <> b")
    while not left.isEmpty():
        trees = _roots(left.groupBy("a").agg(F.min("b").alias("b")).checkpoint())
        roots = _moved(roots, "component", trees).checkpoint()
        left = _moved(_moved(left, "a", trees), "b", trees).where("a <> b").select(
            F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    return roots


def _roots(parents: DataFrame) -> DataFrame:
    """The root above every id ``a`` that points to a smaller id ``b``; each round doubles the way."""
    while True:
        up = parents.select(F.col("a").alias("b"), F.col("b").alias("above"))
        higher = parents.join(up, "b", "left").select("a", F.coalesce("above", "b").alias("b"), F.col("above").isNotNull().alias("moved")).checkpoint()
        parents = higher.select("a", "b")
        if higher.where("moved").isEmpty():
            return parents


def _moved(rows: DataFrame, column: str, trees: DataFrame) -> DataFrame:
    """The rows with the ids of a column replaced by the roots of their trees."""
    root = trees.select(F.col("a").alias(column), F.col("b").alias("root"))
    return rows.join(root, column, "left").withColumn(column, F.coalesce("root", column)).drop("root")
