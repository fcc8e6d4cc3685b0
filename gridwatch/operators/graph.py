"""Graph operators on edge DataFrames: components and multi-source BFS.

Connected components use the alternating large-star / small-star rounds of
Kiveris et al. ("Connected Components in MapReduce and Beyond", SoCC 2014).
Before the first round every task shrinks its own edges to a spanning forest,
so that long chains are mostly gone.  Most components then lie within one task, and
only nodes that several tasks have seen still need work.  If their edges are no more
than a task holds at a time, one such step finishes them and there is no round.
Every round is a handful of joins and partial aggregates; the edge set is
written to the shared checkpoint folder after each round so the lineage
stays short, and the loop ends when the edges form stars around each
component's smallest node.  Nothing is collected on the driver except the
single convergence flag.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridwatch.session import materialize, work_dir

MAX_ROUNDS = 200

# A task holds this many edges at a time while it shrinks them to a forest.
FOREST_EDGES = 1 << 18


def undirected(edges: DataFrame, keys: list[str], src: str = "src", dst: str = "dst") -> DataFrame:
    """Both directions of every edge as (keys..., u, v), self-loops dropped."""
    e = edges.select(*keys, F.col(src).alias("u"), F.col(dst).alias("v")).filter(F.col("u") != F.col("v"))
    return e.unionByName(e.select(*keys, F.col("v").alias("u"), F.col("u").alias("v")))


def _large_star(e: DataFrame, keys: list[str]) -> DataFrame:
    nbrs = undirected(e, keys, "child", "parent")
    low = nbrs.groupBy(*keys, "u").agg(F.min("v").alias("m"))
    # Written out, so that the join shuffles both sides and a hub's edges can be split.
    low = materialize(low.withColumn("m", F.least("m", "u")), "components")
    out = nbrs.filter(F.col("v") > F.col("u")).join(low, keys + ["u"])
    return out.select(*keys, F.col("v").alias("child"), F.col("m").alias("parent")).distinct()


def _small_star(e: DataFrame, keys: list[str]) -> DataFrame:
    nbrs = undirected(e, keys, "child", "parent").filter(F.col("v") < F.col("u"))
    low = materialize(nbrs.groupBy(*keys, "u").agg(F.min("v").alias("m")), "components")
    to_min = nbrs.join(low, keys + ["u"]).select(*keys, F.col("v").alias("child"), F.col("m").alias("parent"))
    self_edge = low.select(*keys, F.col("u").alias("child"), F.col("m").alias("parent"))
    return to_min.unionByName(self_edge).filter(F.col("child") != F.col("parent")).distinct()


def _is_star_forest(e: DataFrame, keys: list[str]) -> bool:
    as_child = e.select(*keys, F.col("child").alias("node"), F.lit(1).alias("c"), F.lit(0).alias("p"))
    as_parent = e.select(*keys, F.col("parent").alias("node"), F.lit(0).alias("c"), F.lit(1).alias("p"))
    per_node = as_child.unionByName(as_parent).groupBy(*keys, "node").agg(
        F.sum("c").alias("c"), F.max("p").alias("p"))
    bad = per_node.filter((F.col("c") > 1) | ((F.col("c") >= 1) & (F.col("p") == 1)))
    return bad.isEmpty()


def _hashable(column: pa.Array) -> list:
    """Values of an Arrow column, structs as tuples."""
    if pa.types.is_struct(column.type):
        return list(zip(*(_hashable(field) for field in column.flatten())))
    return column.to_pylist()


def _spanning_forest(edges: DataFrame, most_edges: int) -> DataFrame:
    """Fewer edges (keys..., child, parent) that connect the same nodes.

    Each task links every node to the smallest one it reaches over ``most_edges`` edges of the task at a time.
    """
    def shrink(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        above: dict[tuple, tuple] = {}

        def top(node: tuple) -> tuple:
            root = node
            while (up := above.setdefault(root, root)) != root:
                root = up
            while node != root:
                above[node], node = root, above[node]
            return root

        def forest(schema: pa.Schema) -> pa.RecordBatch:
            rows = [(*node, top(node)[-1]) for node in list(above) if above[node] != node]
            above.clear()
            columns = zip(*rows) if rows else [()] * len(schema)
            return pa.RecordBatch.from_arrays([pa.array(list(c), f.type) for c, f in zip(columns, schema)], schema=schema)

        seen, schema = 0, None
        for batch in batches:
            schema = batch.schema
            *graph, children, parents = (_hashable(column) for column in batch.columns)
            for *key, child, parent in zip(*graph, children, parents):
                a, b = top((*key, child)), top((*key, parent))
                if a != b:
                    above[max(a, b)] = min(a, b)
            seen += batch.num_rows
            if seen >= most_edges:
                yield forest(schema)
                seen = 0
        if above:
            yield forest(schema)

    return edges.mapInArrow(shrink, edges.schema)


def _cut_leaves(e: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """The edges whose child has no other edge, and all others, each once."""
    ends = (e.select(*keys, F.col("child").alias("node"), "parent")
            .unionByName(e.select(*keys, F.col("parent").alias("node"), F.lit(None).alias("parent"))))
    nodes = materialize(ends.groupBy(*keys, "node").agg(F.count(F.lit(1)).alias("n"), F.collect_set("parent").alias("parents")), "components")
    edges = nodes.select(*keys, F.col("node").alias("child"), F.explode("parents").alias("parent"), "n")
    return edges.filter("n = 1").drop("n"), edges.filter("n > 1").drop("n")


def _stars(e: DataFrame, keys: list[str], max_rounds: int, forest_edges: int) -> DataFrame:
    """One edge from every node to the smallest one of its component."""
    if e.count() <= forest_edges:
        return materialize(_spanning_forest(e.coalesce(1), forest_edges), "components")
    for _ in range(max_rounds):
        if _is_star_forest(e, keys):
            return e
        e = materialize(_small_star(_large_star(e, keys), keys), "components")
    raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")


def connected_components(edges: DataFrame, keys: list[str] | None = None, src: str = "src",
                         dst: str = "dst", max_rounds: int = MAX_ROUNDS, forest_edges: int = FOREST_EDGES) -> DataFrame:
    """Label every node that has an edge with the smallest node of its component.

    ``edges`` holds (keys..., src, dst); ``keys`` split the graph into
    independent graphs (for example one per error key).  Returns
    (keys..., node, component).  Raises if ``max_rounds`` is exceeded.
    """
    keys = list(keys or [])
    e = (edges.select(*keys, F.greatest(src, dst).alias("child"), F.least(src, dst).alias("parent"))
         .filter(F.col("child") != F.col("parent")))
    # Written out first: edges made by Python code would keep two Python workers busy in each task.
    e = materialize(e, "components")
    if e.count() <= forest_edges:
        e = _stars(e, keys, max_rounds, forest_edges)
    else:
        # Neighbours often have close ids, so ranges of ids bring the pieces of a chain together.
        e = materialize(_spanning_forest(e.repartitionByRange(*keys, "parent", "child"), forest_edges), "components")
        leaves, rest = _cut_leaves(e, keys)
        stars = _stars(materialize(rest, "components"), keys, max_rounds, forest_edges)
        # A leaf is never the smallest node, so it only follows its parent.
        top = stars.select(*keys, F.col("child").alias("parent"), F.col("parent").alias("top"))
        leaves = leaves.join(top, [*keys, "parent"], "left").select(*keys, "child", F.coalesce("top", "parent").alias("parent"))
        e = materialize(stars.unionByName(leaves), "components")
    labelled = e.select(*keys, F.col("child").alias("node"), F.col("parent").alias("component"))
    roots = e.select(*keys, F.col("parent").alias("node"), F.col("parent").alias("component")).distinct()
    return labelled.unionByName(roots)


def within_reach(edges: DataFrame, reach: int) -> DataFrame:
    """(node, next, steps) for all pairs at most ``reach`` edges apart, a power of two, by doubling."""
    near = undirected(edges, []).select(F.col("u").alias("node"), F.col("v").alias("next"), F.lit(1).alias("steps")).distinct()
    near, done = materialize(near, "search"), 1
    while done < reach:
        on = near.select(F.col("node").alias("next"), F.col("next").alias("end"), F.col("steps").alias("more"))
        further = (near.join(on, "next").filter(F.col("node") != F.col("end"))
                   .select("node", F.col("end").alias("next"), (F.col("steps") + F.col("more")).alias("steps")))
        near = materialize(near.unionByName(further).groupBy("node", "next").agg(F.min("steps").alias("steps")), "search")
        done *= 2
    return near


def nearest_sources(edges: DataFrame, sources: DataFrame, reach: int = 2, max_rounds: int = 100_000) -> DataFrame:
    """Multi-source breadth-first search on an undirected graph.

    ``sources`` has one column ``node``.  Returns (node, hops, nearest_source) for every node
    reachable from a source: hops is the shortest path length, nearest_source the
    smallest source at that distance.

    Each round covers ``reach`` levels with one join.  It starts from the nodes on the last level
    of the round before, because every shortest path to a farther node crosses that level.
    Those steps can only lead back to that round or to the level it started from,
    so nothing else has to be excluded, and never the whole reached set.
    The pairs within ``reach`` grow with its square or faster, so it is small; take 1 for graphs with hubs.
    """
    spark = edges.sparkSession
    near = within_reach(edges, reach)
    out = work_dir(spark, "search-levels")

    def write_round(df: DataFrame, number: int) -> DataFrame:
        path = f"{out}/round={number}"
        df.select("node", "hops", "nearest_source").write.parquet(path)
        return spark.read.parquet(path)

    found = write_round(sources.select("node", F.lit(0).alias("hops"), F.col("node").alias("nearest_source")).distinct(), 0)
    start, before = found, found.limit(0)
    for number in range(1, max_rounds + 1):
        best = F.min(F.struct((F.col("hops") + F.col("steps")).alias("hops"), "nearest_source")).alias("best")
        step = start.join(near, "node").groupBy(F.col("next").alias("node")).agg(best).select("node", "best.*")
        known = found.select("node").unionByName(before.select("node"))
        found, before = write_round(step.join(known, "node", "left_anti"), number), start
        start = found.filter(F.col("hops") == reach * number)
        if start.isEmpty():
            return spark.read.parquet(out).select("node", "hops", "nearest_source")
    raise RuntimeError(f"search did not finish in {max_rounds} rounds")
