"""A manifest that proves of every row that it is part of a dataset.

Every row is a leaf: the hash of its columns.  The leaves of a tree stand in
order, and every ``WIDTH`` consecutive nodes are hashed into one until one is
left, the tree's own root.  The roots of all trees form a tree of their own,
whose root stands for the whole dataset.  The siblings along the way up are a
row's proof: with them the root can be computed again from the row alone.

Trees are cut into superblocks of ``WIDTH ** LEVELS`` neighbouring nodes, which
are reduced to one node each, again and again, up to the root.  On the way down
the nodes of each superblock are cogrouped with the outer nodes that they need,
those beside the path from the superblock to the root.  One call then finishes
the reduction inside the superblock, joins both parts of each proof and folds it.
No task holds more than a superblock, however large a tree is.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripweather.session import checkpoint_dir

WIDTH, LEVELS = 8, 3
BLOCK = WIDTH**LEVELS

_STEPS = "array<struct<before:string,after:string>>"


def leaf_hash(*columns: Column) -> Column:
    """SHA-256 of some values, each with its length in bytes before it; null is ``-``."""
    parts = [F.coalesce(F.concat(F.octet_length(c.cast("string")).cast("string"), F.lit(":"), c.cast("string")), F.lit("-"))
             for c in columns]
    return F.sha2(F.concat(*parts), 256)


def _hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _numbered(nodes: DataFrame, *order: str) -> DataFrame:
    """Number the nodes of each ``tree`` in order: ``place`` from 0, and ``nodes`` of the tree.

    The rows are sorted across partitions, counted for each tree and partition,
    and numbered from those counts, so a large tree is spread over many tasks.
    """
    keys = ["tree", *order]
    laid = nodes.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("at", F.monotonically_increasing_id()).checkpoint()
    laid = laid.withColumn("part", F.shiftright("at", 33))
    tree = Window.partitionBy("tree")
    parts = (laid.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("rows"))
             .withColumn("nodes", F.sum("rows").over(tree))
             .withColumn("earlier", F.coalesce(F.sum("rows").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))))
    return laid.join(parts, ["tree", "part"]).withColumn("place", F.col("at") - F.col("first") + F.col("earlier")).drop(
        "part", "at", "first", "rows", "earlier")


def _levels(hashes: list[str], nodes: int) -> list[list[str]]:
    """The nodes of a superblock, level by level; ``nodes`` are those of the whole tree."""
    levels = [hashes]
    while nodes > 1 and len(levels) <= LEVELS:
        last = levels[-1]
        levels.append([_hash("".join(last[i:i + WIDTH])) for i in range(0, len(last), WIDTH)])
        nodes = -(-nodes // WIDTH)
    return levels


def _reduced(nodes: DataFrame) -> DataFrame:
    """One node for each superblock."""

    def reduce(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("place")
        size = int(group.nodes.iloc[0])
        return pd.DataFrame({"tree": group.tree.iloc[:1].array, "place": [int(group.place.iloc[0]) // BLOCK],
                             "nodes": [-(-size // BLOCK)], "hash": _levels(group.hash.tolist(), size)[-1]})

    kept = nodes.select("tree", "place", "nodes", "hash", F.expr(f"place div {BLOCK}").alias("block"))
    return kept.groupBy("tree", "block").applyInPandas(reduce, "tree string, place long, nodes long, hash string").checkpoint()


def _paths(group: pd.DataFrame, outer: pd.DataFrame) -> tuple[pd.DataFrame, list[list[tuple[str, str]]]]:
    """The nodes of a superblock in order, and for each the siblings before and after it at every level up to the root."""
    group = group.sort_values("place")
    levels = _levels(group.hash.tolist(), int(group.nodes.iloc[0]))
    above = [[(s["before"], s["after"]) for s in outer.steps.iloc[0]]]
    for level in reversed(levels[:-1]):
        runs = [level[i:i + WIDTH] for i in range(0, len(level), WIDTH)]
        above = [[("".join(run[:k]), "".join(run[k + 1:])), *path] for run, path in zip(runs, above) for k in range(len(run))]
    return group, above


def _with_steps(nodes: DataFrame, outer: DataFrame) -> DataFrame:
    """The nodes' own paths to the root, from those of their superblocks."""

    def steps(group: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        if group.empty or outer.empty:
            return pd.DataFrame({"tree": [], "place": [], "hash": [], "steps": []})
        group, paths = _paths(group, outer)
        return group[["tree", "place", "hash"]].assign(steps=[[{"before": a, "after": b} for a, b in p] for p in paths])

    return _by_superblock(nodes).cogroup(outer.groupBy("tree", "place")).applyInPandas(
        steps, f"tree string, place long, hash string, steps {_STEPS}").checkpoint()


def _by_superblock(nodes: DataFrame):
    return nodes.withColumn("block", F.expr(f"place div {BLOCK}")).groupBy("tree", "block")


def _tree_roots(nodes: DataFrame) -> list[DataFrame]:
    """The nodes and, above them, those of their superblocks up to one node for each tree."""
    layers, most = [nodes], nodes.agg(F.max("nodes")).first()[0] or 1
    while most > 1:
        layers.append(_reduced(layers[-1]))
        most = -(-most // BLOCK)
    return layers


def with_proofs(rows: DataFrame, *, tree: str, order: str, leaf: str = "leaf", checked: str | None = None,
                keep_steps: bool = False) -> DataFrame:
    """Add to each row its place in the dataset's hash tree and check its proof.

    ``leaf`` is a row's hash when the manifest was made and ``checked`` its hash
    now (the same column unless given).  Rows with the same ``tree`` value, null
    included, form a tree in the order of ``order``; repeated values of it stand
    in the order of their leaves.  Returns ``order`` and ``leaf`` with

    - ``subroot`` and ``root``: the root of the row's tree and of the dataset,
    - ``proof_sha256``: the hash of all siblings from the leaf up, left to right,
    - ``folded_root``: the root computed from ``checked`` and the siblings,
    - ``verified``: whether it equals ``root``,
    - ``steps`` if asked for: the siblings before and after the path at each level.

    ``order`` may be of any type that can be cast to text and back.  An empty
    table gives an empty result.
    """
    checkpoint_dir(rows.sparkSession)
    kind = rows.schema[order].dataType
    # The tree's name as text that sorts alike, null first.
    named = F.coalesce(F.concat(F.lit("="), F.col(tree).cast("string")), F.lit(""))
    leaves = rows.select(named.alias("tree"), F.col(order).alias("key"), F.col(leaf).alias("hash"),
                         F.col(checked or leaf).alias("now")).checkpoint()
    leaves = leaves.withColumn("row", F.monotonically_increasing_id())  # so that copies of one row can be dealt out
    leaves = _numbered(leaves, "key", "hash", "row").withColumn("key", F.col("key").cast("string")).drop("row")

    inner = _tree_roots(leaves)
    roots = _numbered(inner[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "hash"), "name")
    upper = _tree_roots(roots)
    top = upper[-1].select("tree", "place", "hash", F.expr(f"cast(array() as {_STEPS})").alias("steps"))
    root = top.select(F.col("hash").alias("root"))
    for nodes in reversed(upper[:-1]):
        top = _with_steps(nodes, top)
    outer = (roots.select("place", "name").join(top, "place")
             .select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("place"), "hash", "steps"))
    subroots = outer.select("tree", F.col("hash").alias("subroot"))
    for nodes in reversed(inner[1:-1]):
        outer = _with_steps(nodes, outer)
    outer = outer.join(subroots, "tree").crossJoin(F.broadcast(root))  # the root is one row

    def folded(group: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        if group.empty or outer.empty:
            return pd.DataFrame({c: [] for c in columns})
        group, paths = _paths(group, outer)
        ends = []
        for node, path in zip(group.now, paths):
            for before, after in path:
                node = _hash(before + node + after)
            ends.append(node)
        found = group[["key", "hash"]].assign(
            subroot=outer.subroot.iloc[0], root=outer.root.iloc[0],
            proof_sha256=[_hash("".join([x for step in path for x in step])) for path in paths], folded_root=ends)
        if keep_steps:
            found["steps"] = [[{"before": a, "after": b} for a, b in path] for path in paths]
        return found

    columns = ["key", "hash", "subroot", "root", "proof_sha256", "folded_root", *["steps"] * keep_steps]
    kinds = ", ".join(f"{c} {_STEPS if c == 'steps' else 'string'}" for c in columns)
    found = _by_superblock(leaves).cogroup(outer.groupBy("tree", "place")).applyInPandas(folded, kinds)
    return found.select(F.col("key").cast(kind).alias(order), F.col("hash").alias("leaf"), *columns[2:],
                        (F.col("folded_root") == F.col("root")).alias("verified"))


def document_proofs(docs: DataFrame, text_now: Column) -> DataFrame:
    """Proofs of all documents, in one tree for each language, checked against their present texts."""
    head = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    hashed = docs.select("doc_id", "lang", leaf_hash(*head, F.col("text")).alias("leaf"), leaf_hash(*head, text_now).alias("now"))
    return with_proofs(hashed, tree="lang", order="doc_id", checked="now")
