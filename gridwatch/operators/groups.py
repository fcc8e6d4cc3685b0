"""Fault groups: adjacent assets sharing an open fault of one error key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridwatch.config import MIN_GROUP_SIZE, STREET_ALERT_MIN_ROWS, STREET_ALERT_RATIO
from gridwatch.operators.cdc import previous_image
from gridwatch.operators.graph import connected_components
from gridwatch.operators.numbering import running_total
from gridwatch.session import materialize

SEQ_BLOCK = 100_000


def network_edges(local: DataFrame, global_: DataFrame) -> DataFrame:
    """One undirected edge per distinct pair named by either neighbour table:
    src < dst, with in_street / in_global flags."""
    def pairs(rows: DataFrame, street: bool) -> DataFrame:
        ends = rows.select("asset_id", F.explode(F.array("first_neighbor_id", "second_neighbor_id")).alias("n"))
        return ends.select(F.least("asset_id", "n").alias("src"), F.greatest("asset_id", "n").alias("dst"),
                           F.lit(street).alias("s"), F.lit(not street).alias("g"))
    both = pairs(local, True).unionByName(pairs(global_, False)).filter(F.col("src") != F.col("dst"))
    return both.groupBy("src", "dst").agg(F.max("s").alias("in_street"), F.max("g").alias("in_global"))


def street_edges(local: DataFrame, global_: DataFrame) -> DataFrame:
    """The graph of every street: street_id, src < dst.

    It holds the pairs of the street's own neighbour rows and of the global rows whose asset lies
    on it, off-street assets included.
    """
    rows = local.unionByName(global_)
    return (rows.select("street_id", "asset_id", F.explode(F.array("first_neighbor_id", "second_neighbor_id")).alias("n"))
            .select("street_id", F.least("asset_id", "n").alias("src"), F.greatest("asset_id", "n").alias("dst")).distinct())


def faulty_assets(faults: DataFrame) -> DataFrame:
    """Distinct (error_key, asset_id) with an open fault (closed_on null);
    null keys and assets are skipped, keys compare as exact text."""
    return (faults.filter(F.col("closed_on").isNull() & F.col("error_key").isNotNull()
                          & F.col("asset_id").isNotNull())
            .select("error_key", "asset_id").distinct())


def fault_edges(edges: DataFrame, faulty: DataFrame) -> DataFrame:
    """Edges whose two ends are faulty for the same key: (error_key, src, dst)."""
    at_src = edges.select("src", "dst").join(faulty.withColumnRenamed("asset_id", "src"), "src")
    return at_src.join(faulty.withColumnRenamed("asset_id", "dst"), ["error_key", "dst"], "left_semi") \
        .select("error_key", "src", "dst")


def fault_components(faulty: DataFrame, fedges: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """(keys..., asset_id, component_id, component_size) for every faulty
    vertex; vertices without edges are components of their own."""
    keys = keys or ["error_key"]
    labels = connected_components(fedges, keys).withColumnRenamed("node", "asset_id")
    comp = faulty.join(labels, keys + ["asset_id"], "left").withColumn(
        "component_id", F.coalesce("component", "asset_id")).drop("component")
    sizes = comp.groupBy(*keys, "component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, keys + ["component_id"]).select(*keys, "asset_id", "component_id", "component_size")


def groups_from_components(components: DataFrame, faults: DataFrame,
                           min_size: int = MIN_GROUP_SIZE) -> DataFrame:
    """Components of at least ``min_size`` assets, with sorted member and
    open fault ids: error_key, min_asset_id, n_assets, asset_ids, fault_ids."""
    members = components.filter(F.col("component_size") >= min_size)
    open_ids = (faults.filter(F.col("closed_on").isNull() & F.col("error_key").isNotNull())
                .select("error_key", "asset_id", F.col("id").alias("fault_id")))
    per_member = (members.join(open_ids, ["error_key", "asset_id"])
                  .groupBy("error_key", "component_id", "asset_id")
                  .agg(F.collect_list("fault_id").alias("_f")))
    return per_member.groupBy("error_key", "component_id").agg(
        F.count(F.lit(1)).alias("n_assets"),
        F.sort_array(F.collect_list("asset_id")).alias("asset_ids"),
        F.sort_array(F.flatten(F.collect_list("_f"))).alias("fault_ids")) \
        .select("error_key", F.col("component_id").alias("min_asset_id"), "n_assets", "asset_ids", "fault_ids")


def street_alerts(local: DataFrame, streets: DataFrame, faults: DataFrame,
                  ratio: float = STREET_ALERT_RATIO, min_rows: int = STREET_ALERT_MIN_ROWS) -> DataFrame:
    """Streets whose open faults of one key exceed ``ratio`` of their
    neighbour rows, on streets with at least ``min_rows`` rows.  Fault rows
    are counted, not distinct assets, over every asset the rows name."""
    n_rows = local.groupBy("street_id").agg(F.count(F.lit(1)).alias("n_rows")) \
        .filter(F.col("n_rows") >= min_rows)
    named = (local.join(n_rows.select("street_id"), "street_id", "left_semi")
             .select("street_id", F.explode(F.array("asset_id", "first_neighbor_id", "second_neighbor_id"))
                     .alias("asset_id")).distinct())
    open_rows = (faults.filter(F.col("closed_on").isNull() & F.col("error_key").isNotNull())
                 .groupBy("error_key", "asset_id").agg(F.count(F.lit(1)).alias("_n")))
    per_key = named.join(open_rows, "asset_id").groupBy("street_id", "error_key").agg(
        F.sum("_n").alias("n_faults"))
    out = per_key.join(n_rows, "street_id").join(streets, "street_id")
    return (out.filter(F.col("n_faults") > F.lit(ratio) * F.col("n_rows"))
            .select("street_id", "street_name", "error_key", "n_rows", "n_faults",
                    (F.col("n_faults") / F.col("n_rows")).alias("share")))


def alert_changes(local: DataFrame, streets: DataFrame, before: DataFrame, changes: DataFrame,
                  ratio: float = STREET_ALERT_RATIO, min_rows: int = STREET_ALERT_MIN_ROWS) -> DataFrame:
    """Every alert raised or cleared while ``changes`` are applied, in ``seq`` order, to the faults ``before``.

    A change takes its fault's old image off the streets of the old asset and puts the new one
    on those of the new asset.  Returns street_id, error_key, change ('raise' or 'clear'), share
    and the seq that caused it, so a street that crosses the ratio twice has two rows.
    """
    images = previous_image(changes, "id", "seq", ["error_key", "asset_id", "closed_on"], seed=before)
    old = F.struct(F.col("prev_error_key").alias("error_key"), F.col("prev_asset_id").alias("asset_id"),
                   F.when(F.col("was_known") & F.col("prev_closed_on").isNull(), -1).alias("step"))
    new = F.struct("error_key", "asset_id", F.when(F.col("closed_on").isNull(), 1).alias("step"))
    steps = (images.select("seq", F.explode(F.array(old, new)).alias("_s")).select("seq", "_s.*")
             .filter(F.col("step").isNotNull() & F.col("error_key").isNotNull()))
    n_rows = local.groupBy("street_id").agg(F.count(F.lit(1)).alias("n_rows")).filter(F.col("n_rows") >= min_rows)
    named = local.select("street_id", F.explode(F.array("asset_id", "first_neighbor_id", "second_neighbor_id"))
                         .alias("asset_id")).distinct()
    steps = (steps.join(named.join(n_rows, "street_id"), "asset_id").groupBy("street_id", "n_rows", "error_key", "seq")
             .agg(F.sum("step").alias("step")).filter(F.col("step") != 0))
    steps = running_total(materialize(steps, "alert-steps"), ["street_id", "error_key"], ["seq"], {"moved": "step"},
                          F.floor(F.col("seq") / SEQ_BLOCK))
    start = street_alerts(local, streets, before, 0.0, min_rows).select("street_id", "error_key", F.col("n_faults").alias("start"))
    count = F.coalesce("start", F.lit(0)) + F.col("moved")
    limit = F.lit(ratio) * F.col("n_rows")
    is_above, was_above = count > limit, count - F.col("step") > limit
    return (steps.join(start, ["street_id", "error_key"], "left").filter(is_above != was_above)
            .select("street_id", "error_key", F.when(is_above, "raise").otherwise("clear").alias("change"),
                    (count / F.col("n_rows")).alias("share"), "seq"))
