"""Replay of fault changes by street-triggered group rules.

An older detection that some sites still run looks at one street at a time: a new fault is
compared with the faults on its own street's graph only, and a group takes in the new asset
but not other faults that it connects.  Its groups therefore depend on the order of
events.  This replay gives the groups such a system would hold, to compare the two during a
switch-over.

Rules, per error key.  Only a fault's first report and its closing touch groups, and only on an asset with a
street; everything else just changes which assets are faulty.

* Opening: if the asset is in a component of three or more faulty assets and in no group, it
  joins the groups of that component: none makes the component a group, several merge.
* Closing the fault that the asset is a member by: components that hold other members are counted.  None
  closes the group and one lets the asset leave.  With more, each component's members become a new group; the
  rest stay, even if they are fewer than three.

Scale: as in :mod:`gridwatch.operators.lifecycle` the replay is cut into pieces that cannot affect
each other, but by a rule of its own.  An asset can stay a member after its last fault has
closed, when a closing is not seen (no street) or names another key or asset.  From
such a change on, its episode counts as open for good, so whatever it may still touch
lies in the same piece.  Pieces stream through their tasks in order; a task holds the
network and the groups of one piece, not its changes.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridwatch.config import MIN_GROUP_SIZE
from gridwatch.operators.cdc import previous_image
from gridwatch.operators.graph import connected_components
from gridwatch.operators.groups import fault_edges
from gridwatch.operators.lifecycle import episode_links
from gridwatch.operators.numbering import along_keys
from gridwatch.session import materialize

SEQ_BLOCK = 1 << 16
_FIRST, _LAST = -(2 ** 63), 2 ** 63 - 1
_PIECE = ["error_key", "piece_asset", "piece_ep"]
_ROW = ["kind", "seq", "phase", "asset_id", "other", "street_id", "fault_id"]


class StreetGroups:
    """Faulty assets and groups of one piece."""

    def __init__(self) -> None:
        self.near: dict[tuple[int, int], set[int]] = defaultdict(set)
        self.open: dict[int, set[int]] = defaultdict(set)
        self.member_by: dict[int, int] = {}
        self.group_of: dict[int, set[int]] = {}

    def component(self, street: int, asset: int) -> set[int]:
        """Faulty assets connected to ``asset`` on the graph of ``street``; none if it is not faulty."""
        found, todo = set(), [asset]
        while todo:
            at = todo.pop()
            if at not in found and self.open.get(at):
                found.add(at)
                todo.extend(self.near.get((street, at), ()))
        return found

    def opened(self, street: int, asset: int, fault: int) -> None:
        component = self.component(street, asset)
        if len(component) < MIN_GROUP_SIZE or asset in self.group_of:
            return
        groups = {id(self.group_of[a]): self.group_of[a] for a in component if a in self.group_of}
        if groups:
            self.member_by[asset] = fault
            self._form(set().union({asset}, *groups.values()))
        else:
            self.member_by.update({a: min(self.open[a]) for a in component})
            self._form(component)

    def closed(self, street: int, asset: int, fault: int) -> None:
        if self.member_by.get(asset) != fault:
            return
        group = self.group_of.pop(asset)
        del self.member_by[asset]
        group.discard(asset)
        parts, left = [], set(group)
        while left:
            component = self.component(street, left.pop())
            left -= component
            if len(component) >= MIN_GROUP_SIZE:
                parts.append(component & group)
        if not parts:
            for a in group:
                del self.group_of[a], self.member_by[a]
        elif len(parts) > 1:
            for part in parts:
                group -= part
                self._form(part)

    def _form(self, members: set[int]) -> None:
        for a in members:
            self.group_of[a] = members

    def apply(self, kind: str, asset: int, other: int, street: int, fault: int) -> None:
        if kind == "edge":
            self.near[street, asset].add(other)
            self.near[street, other].add(asset)
        elif kind == "join":
            self.open[asset].add(fault)
        elif kind == "leave":
            self.open[asset].discard(fault)
        elif kind == "opened":
            self.opened(street, asset, fault)
        else:
            self.closed(street, asset, fault)


def _replay(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Replay the pieces of a partition that is sorted by piece and order."""
    piece, groups = None, StreetGroups()

    def members() -> list[tuple]:
        return [(piece[0], a, groups.member_by[a], sorted(group)) for a, group in groups.group_of.items()]

    def frame(rows: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(rows, columns=["error_key", "asset_id", "fault_id", "group_asset_ids"])

    for batch in batches:
        out = []
        columns = [batch[c].tolist() for c in [*_PIECE, "kind", "asset_id", "other", "street_id", "fault_id"]]
        for key, first, ep, *row in zip(*columns):
            if piece != (key, first, ep):
                out += members() if piece else []
                piece, groups = (key, first, ep), StreetGroups()
            groups.apply(*row)
        if out:
            yield frame(out)
    if piece and groups.group_of:
        yield frame(members())


def _steps(changes: DataFrame, before: DataFrame, streets_of: DataFrame) -> DataFrame:
    """What every change does, in order: faults leave and join assets, then the change is looked at.

    ``lingers`` marks a fault that leaves an asset without the closing being seen there.
    """
    imaged = previous_image(changes, "id", "seq", ["error_key", "asset_id", "closed_on"], seed=before)
    imaged = imaged.join(streets_of, "asset_id", "left")
    is_open = F.col("closed_on").isNull()
    was_open = F.col("was_known") & F.col("prev_closed_on").isNull()
    same = F.col("error_key").eqNullSafe(F.col("prev_error_key")) & F.col("asset_id").eqNullSafe(F.col("prev_asset_id"))
    seen = F.col("street_id").isNotNull()

    def step(kind: str, phase: int, when, key: str = "error_key", asset: str = "asset_id", lingers=F.lit(False)):
        return F.when(when, F.struct(F.lit(kind).alias("kind"), F.lit(phase).alias("phase"), F.col(key).alias("error_key"),
                                     F.col(asset).alias("asset_id"), lingers.cast("int").alias("lingers")))

    steps = F.array_compact(F.array(
        step("leave", 0, was_open & ~(is_open & same), "prev_error_key", "prev_asset_id", ~(same & seen)),
        step("join", 1, is_open & ~(was_open & same)),
        step("opened", 2, ~F.col("was_known") & is_open & seen),
        step("closed", 2, F.col("was_known") & ~is_open & seen)))
    stored = before.filter(F.col("closed_on").isNull()).select(
        F.lit(_FIRST).alias("seq"), F.col("id").alias("fault_id"), F.lit(None).cast("bigint").alias("street_id"), F.lit("join").alias("kind"),
        F.lit(-1).alias("phase"), "error_key", "asset_id", F.lit(0).alias("lingers"))
    return (imaged.select("seq", F.col("id").alias("fault_id"), "street_id", F.explode(steps).alias("step"))
            .select("seq", "fault_id", "street_id", "step.*").unionByName(stored)
            .filter(F.col("error_key").isNotNull() & F.col("asset_id").isNotNull()))


def street_group_members(changes: DataFrame, before: DataFrame, edges: DataFrame, streets_of: DataFrame) -> DataFrame:
    """Open memberships after ``changes``, by the street-triggered rules and starting without groups.

    ``changes``: seq, id, error_key, asset_id, closed_on.  ``before``: the faults before them.  ``edges``:
    street_id, src, dst, the graph of every street.  ``streets_of``: asset_id and street_id of assets with a street.

    Returns error_key, asset_id, fault_id (the one that it joined by) and group_asset_ids.
    """
    part, order = ["error_key", "asset_id"], ["seq", "phase", "fault_id"]
    block = F.expr(f"seq div {SEQ_BLOCK}")
    steps = _steps(changes, before, streets_of).withColumn("delta", F.expr("case kind when 'join' then 1 when 'leave' then -1 else 0 end"))

    def number(rows: DataFrame, total) -> DataFrame:
        rows = total(rows, {"n_open": "delta", "n_lingers": "lingers"})
        starts = ((F.col("delta") > 0) & (F.col("n_open") == 1) & (F.col("n_lingers") == 0)).cast("int")
        return total(rows.withColumn("starts", starts), {"ep": "starts"})

    steps = materialize(along_keys(materialize(steps, "street-steps"), part, order, block, number), "street-steps")

    at = F.struct("seq", "phase")
    never = F.struct(F.lit(_LAST).alias("seq"), F.lit(3).alias("phase"))
    # The closing is looked at after the fault has left, so an asset is done at the end of that change.
    done = F.struct("seq", F.lit(2).alias("phase"))
    episodes = materialize(
        steps.filter("ep > 0").groupBy("error_key", "asset_id", "ep").agg(
            F.min(at).alias("start"), F.max(F.when((F.col("delta") < 0) & (F.col("n_open") == 0), done)).alias("last"),
            F.max("n_lingers").alias("lingers"))
        .withColumn("end", F.when(F.col("lingers") == 0, F.coalesce("last", never)).otherwise(never)).drop("last", "lingers"),
        "street-episodes")
    faulty = episodes.select("error_key", "asset_id").distinct()
    links = materialize(episode_links(episodes, fault_edges(edges.select("src", "dst").distinct(), faulty)), "street-links")
    node = F.struct(F.col("asset_id").alias("asset_id"), F.col("ep").alias("ep"))
    pieces = materialize(
        episodes.withColumn("node", node).join(connected_components(links, ["error_key"]), ["error_key", "node"])
        .select("error_key", "node", "asset_id", "ep", F.col("component.asset_id").alias("piece_asset"),
                F.col("component.ep").alias("piece_ep")), "street-pieces")

    known = steps.join(pieces, ["error_key", "asset_id", "ep"]).withColumn("other", F.lit(None).cast("bigint"))
    ends = links.select("error_key", F.col("src").alias("node"), F.col("src.asset_id").alias("a"), F.col("dst.asset_id").alias("b"))
    pairs = (ends.join(pieces.select("node", *_PIECE), ["error_key", "node"])
             .select(*_PIECE, F.least("a", "b").alias("src"), F.greatest("a", "b").alias("dst")).distinct())
    graph = pairs.join(edges, ["src", "dst"]).select(
        *_PIECE, F.lit("edge").alias("kind"), F.lit(_FIRST).alias("seq"), F.lit(-2).alias("phase"), F.col("src").alias("asset_id"),
        F.col("dst").alias("other"), "street_id", F.lit(0).cast("bigint").alias("fault_id"))
    rows = known.select(*_PIECE, *_ROW).unionByName(graph.select(*_PIECE, *_ROW)).fillna(-1, ["other", "street_id"])
    # The replay is Python work, not bytes: adaptive execution would merge its small input into a few tasks.
    spark = rows.sparkSession
    slots = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 2 * spark.sparkContext.defaultParallelism)
    return (rows.repartition(slots, *_PIECE).sortWithinPartitions(*_PIECE, "seq", "phase", "fault_id")
            .mapInPandas(_replay, "error_key string, asset_id long, fault_id long, group_asset_ids array<long>"))
