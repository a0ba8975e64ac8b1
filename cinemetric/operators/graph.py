"""Graph algorithms on co-occurrence data, as iterative DataFrame jobs.

Neither algorithm materialises all pairs of a record's members:

* Connected components link each member of a record to the record's smallest
  member (a star), which preserves connectivity with one edge per member, then
  run the alternating large-star / small-star rounds of Kiveris et al.,
  "Connected Components in MapReduce and Beyond" (SoCC 2014), which converge in
  O(log^2 n) rounds whatever the graph's diameter.
* PageRank on the weighted keyword co-occurrence graph W = B^T B - diag (B the
  record x keyword incidence) is computed through B itself: a keyword's share
  reaches its records and comes back, so each round costs a window and an
  aggregation over the incidence, linear in its size, even for a phrase on
  millions of films. The stationary ranks are found by conjugate gradients on
  the symmetrised system instead of plain power iteration.

Each round's state is written as a table under the session's shared
checkpoint folder and read back, which cuts both the lineage (a lost executor
recomputes at most one round) and the logical plan, which would otherwise
double with every round because a round reads the previous state twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinemetric.session import scratch_dir


class _Rounds:
    """Round tables of one iterative job under the shared checkpoint folder.

    Only the tables written by this object are ever removed, and only once a
    newer round has been written.
    """

    def __init__(self, spark, purpose: str, keep: int | None = 2):
        self.spark = spark
        self.root = scratch_dir(spark, purpose)
        self.keep = keep
        self.paths: list[str] = []

    def put(self, df: DataFrame) -> DataFrame:
        path = f"{self.root}/round-{len(self.paths):05d}"
        df.write.mode("errorifexists").parquet(path)
        self.paths.append(path)
        if self.keep is not None and len(self.paths) > self.keep:
            self._remove(self.paths[-self.keep - 1])
        return self.spark.read.parquet(path)

    def _remove(self, path: str) -> None:
        jvm = self.spark.sparkContext._jvm
        jpath = jvm.org.apache.hadoop.fs.Path(path)
        jpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(jpath, True)


# ---------------------------------------------------------------- components

def star_edges(memberships: DataFrame, group_col: str, node_col: str) -> DataFrame:
    """Edges (src, dst) linking each member of a group to the group's minimum."""
    mins = memberships.groupBy(group_col).agg(F.min(node_col).alias("_root"))
    return (memberships.join(mins, group_col)
            .filter(F.col(node_col) != F.col("_root"))
            .select(F.col(node_col).alias("src"), F.col("_root").alias("dst"))
            .distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("src", "dst").unionByName(
        edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    mins = both.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("m"))
    return (both.filter(F.col("dst") > F.col("src")).join(mins, "src")
            .select(F.col("dst").alias("src"), F.col("m").alias("dst")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    oriented = edges.select(F.greatest("src", "dst").alias("hi"),
                            F.least("src", "dst").alias("lo")).filter(F.col("hi") != F.col("lo"))
    mins = oriented.groupBy("hi").agg(F.min("lo").alias("m"))
    lows = (oriented.join(mins, "hi").filter(F.col("lo") != F.col("m"))
            .select(F.col("lo").alias("src"), F.col("m").alias("dst")))
    highs = mins.select(F.col("hi").alias("src"), F.col("m").alias("dst"))
    return lows.unionByName(highs).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """(node, component, size): component = smallest node id it is connected to.

    ``nodes`` has a column ``node``; ``edges`` has ``src`` and ``dst`` of the
    same type. Nodes without edges form components of size one.
    """
    rounds = _Rounds(edges.sparkSession, "components")
    current = rounds.put(edges.select("src", "dst").filter(F.col("src") != F.col("dst")))
    for _ in range(max_rounds):
        nxt = rounds.put(_small_star(_large_star(current)))
        # One job: an edge in only one of the two rounds means not converged.
        changed = (nxt.withColumn("_new", F.lit(True))
                   .join(current.withColumn("_old", F.lit(True)), ["src", "dst"], "full_outer")
                   .filter(F.col("_new").isNull() | F.col("_old").isNull())
                   .limit(1).count())
        current = nxt
        if changed == 0:
            break
    else:
        raise RuntimeError("connected components did not converge")
    # After convergence every non-root node has exactly one edge, to its root.
    labels = current.groupBy(F.col("src").alias("node")).agg(F.min("dst").alias("component"))
    all_nodes = nodes.select("node").distinct()
    labelled = (all_nodes.join(labels, "node", "left")
                .withColumn("component", F.least(F.coalesce("component", "node"), F.col("node"))))
    sizes = labelled.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labelled.join(sizes, "component").select("node", "component", "size")


# ---------------------------------------------------------------- pagerank

def _apply(table: DataFrame, edges: DataFrame, col: str, damping: float) -> DataFrame:
    """``table`` plus ``a = (I - d S) v`` for the vector v in ``col``, S = D^-1/2 W D^-1/2.

    With ``y = v / sqrt(deg)``, ``(W y)_v = sum over v's groups g of (T_g - y_v)``
    where ``T_g`` sums ``y`` over ``g``: a window per group and an aggregation
    per node over the incidence.
    """
    y = table.select("node", (F.col(col) / F.sqrt("deg")).alias("y"))
    flows = (edges.join(y, "node")
             .select("node", (F.sum("y").over(Window.partitionBy("group")) - F.col("y"))
                     .alias("f")))
    wy = flows.groupBy("node").agg(F.sum("f").alias("wy"))
    return (table.join(wy, "node")
            .withColumn("a", F.col(col) - F.lit(damping) * F.col("wy") / F.sqrt("deg"))
            .drop("wy"))


def _dot(df: DataFrame, *pairs: tuple[str, str]) -> list[float]:
    row = df.agg(*[F.sum(F.col(a) * F.col(b)) for a, b in pairs]).first()
    return [float(v or 0.0) for v in row]


def incidence_pagerank(incidence: DataFrame, damping: float = 0.85, tol: float = 1e-10,
                       max_rounds: int = 300) -> DataFrame:
    """(node, rank): PageRank of the co-occurrence graph of ``incidence``.

    ``incidence`` holds ``(group, node)`` memberships (repeats are ignored).
    Two nodes are linked with weight = number of groups holding both. A node
    passes its rank to neighbours in proportion to edge weight, a node without
    neighbours spreads it evenly over all nodes, teleport is uniform. Ranks sum
    to 1; ``tol`` bounds the L1 error of the returned ranks.

    Nodes without neighbours all hold the same rank, a scalar fixed point. For
    the linked nodes the stationary ranks solve ``(I - d W D^-1) r = c`` with
    ``W`` the co-occurrence weights, ``D`` the weighted degrees and ``c`` the
    teleport plus the spread of the unlinked mass. Since ``W`` is symmetric,
    ``r = D^1/2 z`` turns this into ``(I - d S) z = D^-1/2 c`` with ``S``
    symmetric and the spectrum of ``I - d S`` inside ``[1 - d, 1 + d]``, which
    conjugate gradients solve in about a quarter of the rounds power
    iteration needs. Every product with ``S`` goes through the incidence
    (:func:`_apply`), never through node pairs. Each round writes its state
    to a table, which bounds lineage and plan size.
    """
    spark = incidence.sparkSession
    inc = incidence.select("group", "node").distinct()
    sizes = inc.groupBy("group").agg(F.count(F.lit(1)).alias("k"))
    static = _Rounds(spark, "pagerank-graph", keep=None)
    rounds = _Rounds(spark, "pagerank-rank")
    linked = static.put(inc.join(sizes, "group").filter(F.col("k") > 1))
    degrees = static.put(linked.groupBy("node").agg(F.sum(F.col("k") - 1).alias("deg")))
    all_nodes = incidence.select("node").distinct()
    n_nodes = all_nodes.count()
    if n_nodes == 0:
        return spark.createDataFrame([], "node string, rank double")
    n_linked, max_deg = degrees.agg(F.count(F.lit(1)), F.max("deg")).first()
    n_alone = n_nodes - n_linked
    # Unlinked mass D solves D = n_alone * ((1 - d) / N + d * D / N).
    alone_mass = n_alone * (1.0 - damping) / (n_nodes - damping * n_alone)
    c = (1.0 - damping) / n_nodes + damping * alone_mass / n_nodes
    # An L1 error in r of at most sqrt(n_linked * max_deg) * |res|_2 / (1 - d).
    res_goal = tol * (1.0 - damping) / max(1.0, (n_linked * (max_deg or 1)) ** 0.5)
    ranked = spark.createDataFrame([], "node string, rank double")
    if n_linked:
        edges = linked.select("group", "node").repartition("group").persist()
        start = degrees.select("node", "deg", (F.lit(c) / F.sqrt("deg")).alias("b"))
        state = rounds.put(_apply(start, edges, "b", damping).select(
            "node", "deg", F.col("b").alias("z"), (F.col("b") - F.col("a")).alias("res"),
            (F.col("b") - F.col("a")).alias("p")))
        (rr,) = _dot(state, ("res", "res"))
        # Double precision cannot push the residual much below 1e-14 of its start.
        res_goal = max(res_goal, 1e-14 * rr ** 0.5)
        for _ in range(max_rounds):
            if rr ** 0.5 <= res_goal:
                break
            with_ap = rounds.put(_apply(state, edges, "p", damping))
            (p_ap,) = _dot(with_ap, ("p", "a"))
            alpha = rr / p_ap
            moved = with_ap.select("node", "deg", "p",
                                   (F.col("z") + F.lit(alpha) * F.col("p")).alias("z"),
                                   (F.col("res") - F.lit(alpha) * F.col("a")).alias("res"))
            (rr_next,) = _dot(moved, ("res", "res"))
            beta = rr_next / rr
            state = moved.select("node", "deg", "z", "res",
                                 (F.col("res") + F.lit(beta) * F.col("p")).alias("p"))
            rr = rr_next
        else:
            raise RuntimeError("PageRank did not converge")
        ranked = state.select("node", (F.col("z") * F.sqrt("deg")).alias("rank"))
        ranked = rounds.put(ranked)
        edges.unpersist()
    alone_rank = alone_mass / n_alone if n_alone else 0.0
    alone = (all_nodes.join(degrees.select("node"), "node", "left_anti")
             .select("node", F.lit(alone_rank).alias("rank")))
    return ranked.unionByName(alone)
