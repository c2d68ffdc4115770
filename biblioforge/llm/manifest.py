"""A Merkle tree over a dataset: one root hash for all rows, and a proof for each row.

Rows are hashed into leaves, each source has a tree of its own, and the tops
of these trees are the leaves of the last one. Trees grow level by level. In
each level the first node of every run of ``ARITY`` computes the numbers of
its siblings, gets their hashes by an equijoin, and emits the parent. A row's
proof are the siblings on its way to the root: whoever holds a row, its proof
and the root can tell whether the row is what it was when the tree was built.

A run has at most ``ARITY`` nodes, so no join or group holds more rows than
that, also when one source has most rows. Leaves get their numbers from a
range partitioning, not from a window over a source.

Defined results: a null value hashes as ``-``, unlike an empty text, and a
null source has a tree of its own. Rows that repeat a doc_id are ordered by
their hashes. An empty table gives no rows. Columns that aren't listed, also
ones named like those added here, change nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from biblioforge.session import written

ARITY = 16
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
#: The siblings before and after a node; ``alone`` marks the top of a tree that others still outgrow.
STEPS = "array<struct<alone: boolean, left: string, right: string>>"


def row_hash(columns: list[Column]) -> Column:
    """The hash of a row: each value as its number of bytes, a colon and its text."""
    texts = [c.cast("string") for c in columns]
    fields = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*fields), 256)


@dataclass
class Manifest:
    """The rows as ``leaves`` with their tree and number, and what grows from them.

    ``levels`` has the runs of siblings with their parents, from the leaves up;
    ``tops`` the tops of all trees, as leaves of the last one; ``last`` its levels.
    """

    leaves: DataFrame
    levels: list[DataFrame]
    tops: DataFrame
    last: list[DataFrame]


def _numbered(rows: DataFrame, tree: str, order: list[str]) -> DataFrame:
    """Rows with ``at``, their number from 0 within the tree, and ``size``, the tree's number of rows.

    The tree may be null. ``order`` has to tell all rows apart.
    """
    # written, so that the rows a task gets and their numbers are fixed
    placed = written(rows.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order)
                     .withColumn("place", F.monotonically_increasing_id()), "ordered-hashes")
    task = F.shiftright("place", 33)
    parts = placed.groupBy(tree, task.alias("task")).agg(F.min("place").alias("start"), F.count("*").alias("rows"))
    whole = Window.partitionBy(tree)
    parts = parts.select(
        F.col(tree).alias("part_tree"), F.col("task").alias("part_task"), F.sum("rows").over(whole).alias("size"),
        (F.sum("rows").over(whole.orderBy("task")) - F.col("rows") - F.col("start")).alias("shift"))
    same = F.col(tree).eqNullSafe(F.col("part_tree")) & (task == F.col("part_task"))
    return placed.join(parts, same).withColumn("at", F.col("place") + F.col("shift")).drop("part_tree", "part_task", "place", "shift")


def _runs(nodes: DataFrame) -> DataFrame:
    """Per run of siblings: their hashes in order, and the parent's number, hash and level size."""
    first = nodes.filter(F.col("at") % ARITY == 0)
    last = F.least(F.col("at") + ARITY, F.col("size")) - 1
    wanted = first.select("tree", "size", F.explode(F.sequence("at", last)).alias("at"))
    siblings = wanted.join(nodes.select("tree", "at", "hash"), ["tree", "at"])
    run = F.array_sort(F.collect_list(F.struct("at", "hash")))
    return siblings.groupBy("tree", "size", F.floor(F.col("at") / ARITY).alias("parent")).agg(run["hash"].alias("hashes")).select(
        "tree", F.col("parent").alias("at"), F.ceil(F.col("size") / ARITY).alias("size"), (F.col("size") == 1).alias("alone"), "hashes",
        F.when(F.col("size") == 1, F.col("hashes")[0]).otherwise(F.sha2(F.concat_ws("", "hashes"), 256)).alias("hash"))


def _grown(nodes: DataFrame) -> list[DataFrame]:
    """All levels above the nodes, until each tree has one node left."""
    levels, largest = [], nodes.agg(F.max("size")).first()[0] or 0
    while largest > 1:
        nodes, largest = written(_runs(nodes), "tree-level"), -(-largest // ARITY)
        levels.append(nodes)
    return levels


def build(rows: DataFrame) -> Manifest:
    """The trees over rows with ``source``, ``doc_id`` and ``hash``; other columns stay with the leaves."""
    kept = written(rows.withColumn("row", F.monotonically_increasing_id()), "row-hashes")
    leaves = written(_numbered(kept, "source", ["doc_id", "hash", "row"]).drop("row")
                     .withColumn("tree", F.coalesce(F.concat(F.lit("="), "source"), F.lit("-"))), "leaves")
    levels = _grown(leaves)
    # "-" sorts before "=", so the null source comes first
    tops = (levels[-1] if levels else leaves).select(F.lit("").alias("tree"), F.col("tree").alias("below"), "hash")
    tops = written(_numbered(tops, "tree", ["below"]), "tree-tops")
    return Manifest(leaves, levels, tops, _grown(tops))


def _step(at: Column) -> Column:
    """The siblings of the node ``at`` among the ``hashes`` of its run."""
    inside = (at % ARITY).cast("int")
    return F.array(F.struct("alone", F.concat_ws("", F.slice("hashes", F.lit(1), inside)).alias("left"),
                            F.concat_ws("", F.slice("hashes", inside + 2, F.lit(ARITY))).alias("right")))


def _down(ways: DataFrame, level: DataFrame) -> DataFrame:
    """From the ways to the root of a level's parents to those of its nodes."""
    nodes = level.select("tree", "at", "alone", "hashes").join(ways, ["tree", "at"])
    nodes = nodes.select("*", F.posexplode("hashes").alias("inside", "hash")).withColumn("at", F.col("at") * ARITY + F.col("inside"))
    return nodes.withColumn("steps", F.concat(_step(F.col("at")), "steps")).drop("alone", "hashes", "inside", "hash")


def proofs(manifest: Manifest) -> DataFrame:
    """The leaves, each with the ``subroot`` of its source, the ``root``, and the ``steps`` that lead there."""
    top = manifest.last[-1] if manifest.last else manifest.tops
    ways = top.select("tree", "at", F.array().cast(STEPS).alias("steps"), F.col("hash").alias("root"))
    for level in reversed(manifest.last):
        ways = _down(ways, level)
    ways = manifest.tops.join(ways, ["tree", "at"]).select(
        F.col("below").alias("tree"), F.lit(0).cast("long").alias("at"), "steps", "root", F.col("hash").alias("subroot"))
    for level in reversed(manifest.levels[1:]):
        ways = _down(ways, level)
    if not manifest.levels:
        return manifest.leaves.join(ways, ["tree", "at"])
    # Siblings share the rest of the way, so leaves look up their run's instead of each having its own.
    runs = manifest.levels[0].select("tree", "at", "alone", "hashes").join(ways, ["tree", "at"]).withColumnRenamed("at", "parent")
    leaves = manifest.leaves.withColumn("parent", F.floor(F.col("at") / ARITY))
    return leaves.join(runs, ["tree", "parent"]).withColumn("steps", F.concat(_step(F.col("at")), "steps")).drop("alone", "hashes", "parent")


def folded(leaf: Column, steps: Column) -> Column:
    """The root that a leaf and the siblings on its way lead to."""
    return F.aggregate(steps, leaf, lambda below, step: F.when(step["alone"], below).otherwise(
        F.sha2(F.concat(step["left"], below, step["right"]), 256)))


def verify(docs: DataFrame, found: dict[str, str]) -> DataFrame:
    """Build the trees of documents and check what was found later in their place.

    ``found`` names, for some of the hashed columns, the column with the value
    found later. Per document: its ``leaf``, ``subroot`` and ``root``, the hash
    of its proof's siblings, the ``folded_root`` of the values found, and
    whether that is the root.
    """
    rows = docs.select("doc_id", "source", row_hash([F.col(c) for c in COLUMNS]).alias("hash"),
                       row_hash([F.col(found.get(c, c)) for c in COLUMNS]).alias("found"))
    siblings = F.concat_ws("", F.transform("steps", lambda step: F.concat(step["left"], step["right"])))
    return proofs(build(rows)).select(
        "doc_id", F.col("hash").alias("leaf"), "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
        folded(F.col("found"), F.col("steps")).alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))
