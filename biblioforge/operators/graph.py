"""Co-author graph analytics without materializing author pairs.

The co-author graph links two authors when they share a work. Both
algorithms here work on the bipartite author-work incidence table (one row
per distinct author per work), which grows linearly with bylines; the pair
graph would grow with the square of each byline. Every iteration's result
is checkpointed into the shared checkpoint folder, which cuts the growing
lineage and lets a lost executor resume from the last round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from biblioforge.operators.components import component_labels
from biblioforge.session import materialize


def incidence(authors: DataFrame) -> DataFrame:
    """Distinct (publication_id, author_id) rows of the authorships."""
    return authors.select("publication_id", "author_id").distinct()


def _partitions(spark) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _observed(df: DataFrame, name: str, *metrics):
    """Checkpoint ``df`` and return it with metrics observed during that same job."""
    obs = Observation(name)
    out = materialize(df.observe(obs, *metrics))
    return out, obs.get


def _node_join(inc: DataFrame, nodes: DataFrame, small: bool) -> DataFrame:
    return inc.join(F.broadcast(nodes), "node") if small else inc.join(nodes, "node")


def _layout(inc: DataFrame, n_nodes: int, max_broadcast_nodes: int, parts: int):
    """Place the incidence rows for the rounds; returns (rows, per-author values are broadcast).

    With at most ``max_broadcast_nodes`` authors the per-author values are
    broadcast and the rows are partitioned by work, so an author on a huge
    share of works is spread over many tasks and per-work sums need no
    shuffle. Above the bound the rows are partitioned by author so the
    per-author join needs no shuffle.
    """
    small = n_nodes <= max_broadcast_nodes
    key = "publication_id" if small else "node"
    return materialize(inc.repartition(parts, key)), small


def connected_components(authors: DataFrame) -> DataFrame:
    """Component of every author, labelled by its smallest author id, with the component's size.

    Each author of a work is linked to the work's first author id, which
    connects the same authors as all pairs would. Authors alone on their works
    keep their own id.
    """
    inc = incidence(authors)
    first = inc.groupBy("publication_id").agg(F.min("author_id").alias("a"))
    labels = component_labels(inc.join(first, "publication_id").select("a", F.col("author_id").alias("b")))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("author_id"), F.col("label").alias("component_id"), "component_size")


def pagerank(authors: DataFrame, damping: float = 0.85, tol: float = 1e-7,
             max_iter: int = 1000, max_broadcast_nodes: int = 1_000_000) -> DataFrame:
    """PageRank of authors on the co-author graph weighted by shared works.

    With w(u, v) the number of works two distinct authors share and
    W(u) = sum over u's works of (authors on the work - 1), ranks solve
    r(v) = b + d * sum over u of r(u) w(u, v) / W(u). The z authors without
    co-authors spread their rank over all N, which makes b = (1 - d) / (N - d z);
    b is also the rank of each of them, so only the others take part in the steps.
    Writing x(u) = r(u) / W(u) and S(p) = sum of x over work p's authors, the
    pair sum equals the sum over v's works of S(p) - x(v), so a step needs two
    sums over the incidence table and never lists pairs.

    As w is symmetric, the ranks are found by conjugate gradients, in far fewer
    steps than by passing ranks on until they settle. Authors are numbered, so
    that steps shuffle numbers and not ids. Steps repeat until passing ranks on
    once more would change none by ``tol`` times the mean rank 1 / N.
    """
    spark = authors.sparkSession
    parts = _partitions(spark)
    inc0 = materialize(incidence(authors))
    work_size = inc0.groupBy("publication_id").agg(F.count(F.lit(1)).alias("k"))
    sized = inc0.join(work_size, "publication_id")
    weights = sized.groupBy("author_id").agg(F.sum(F.col("k") - 1).alias("out_weight"))
    nodes, seen = _observed(weights.repartition(parts, "author_id").withColumn("node", F.monotonically_increasing_id()),
                            "nodes", F.count(F.lit(1)).alias("n"), F.count_if(F.col("out_weight") == 0).alias("z"))
    n, alone = seen["n"], seen["z"]
    base = (1 - damping) / (n - damping * alone) if n else None
    unlinked = nodes.filter("out_weight = 0").select("author_id", F.lit(base).cast("double").alias("pagerank"))
    if n == alone:
        return unlinked
    links = sized.filter("k > 1").join(nodes.select("author_id", "node"), "author_id").select("publication_id", "node")
    inc, small = _layout(links, n - alone, max_broadcast_nodes, parts)
    work = Window.partitionBy("publication_id")

    def with_flow(state: DataFrame, per_link) -> DataFrame:
        """``state`` and what each author gets from co-authors that pass on ``per_link`` for each shared work."""
        x = state.select("node", per_link.alias("x"))
        flow = (_node_join(inc, x, small).withColumn("s", F.sum("x").over(work))
                .groupBy("node").agg(F.sum(F.col("s") - F.col("x")).alias("flow")))
        return state.join(flow, "node")

    rank, error, move, w = F.col("rank"), F.col("error"), F.col("move"), F.col("out_weight")
    # Equal ranks are exact if all authors have equally many links. Their sum is right, and stays so.
    state = (nodes.filter("out_weight > 0").select("node", "out_weight", F.lit(base / (1 - damping)).alias("rank"))
             .repartition(parts, "node"))
    state = materialize(with_flow(state, rank / w).select(
        "node", "out_weight", "rank", (F.lit(base) + F.lit(damping) * F.col("flow") - rank).alias("error"),
        F.lit(0.0).alias("move")).repartition(parts, "node"))
    before = None
    for _ in range(max_iter):
        size, delta = state.agg(F.sum(error * error / w), F.max(F.abs(error))).first()
        if delta < tol / n:
            break
        state = state.withColumn("move", error + F.lit(size / before if before else 0.0) * move)
        # The error that each move takes away, and by that how far to go.
        state = with_flow(state, move / w).withColumn("gain", move - F.lit(damping) * F.col("flow")).drop("flow")
        state, seen = _observed(state.repartition(parts, "node"), "pagerank", F.sum(move * F.col("gain") / w).alias("curve"))
        far = F.lit(size / seen["curve"])
        state = state.select("node", "out_weight", (rank + far * move).alias("rank"),
                             (error - far * F.col("gain")).alias("error"), "move")
        before = size
    else:
        raise RuntimeError(f"ranks still change by {delta} after {max_iter} steps")
    linked = state.join(nodes, "node").select("author_id", F.col("rank").alias("pagerank"))
    return linked.unionByName(unlinked)
