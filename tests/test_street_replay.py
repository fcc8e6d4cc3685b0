"""Street-triggered groups against a model that applies one change after another to whole tables."""

import random

import pytest

from gridwatch.operators.groups import street_edges
from gridwatch.operators.neighbors import global_neighbors, street_neighbors
from gridwatch.operators.street_replay import street_group_members
from gridwatch.plans.common import fault_records, table


def _model(changes, before, edges, street_of):
    """Open memberships as {(key, asset): (fault, members)}."""
    faults = {f[0]: f[1:] for f in before}  # id -> key, asset, closed_on
    groups, joined = [], {}  # (key, members), (key, asset) -> fault

    def parts(street, key):
        faulty = {a for k, a, closed in faults.values() if k == key and closed is None and a is not None}
        label = {a: a for a in faulty}
        own = [(a, b) for s, a, b in edges if s == street and a in faulty and b in faulty]
        moved = True
        while moved:
            moved = False
            for a, b in own:
                if label[a] != label[b]:
                    label[a] = label[b] = min(label[a], label[b])
                    moved = True
        found = {}
        for a, first in label.items():
            found.setdefault(first, set()).add(a)
        return [p for p in found.values() if len(p) >= 3]

    for _, fault, key, asset, closed in sorted(changes):
        known = fault in faults
        faults[fault] = (key, asset, closed)
        street = street_of.get(asset)
        if street is None:
            continue
        if not known and closed is None and (key, asset) not in joined:
            for part in parts(street, key):
                if asset in part:
                    touched = [g for g in groups if g[0] == key and g[1] & part]
                    groups = [g for g in groups if g not in touched]
                    if touched:
                        groups.append((key, set().union({asset}, *[g[1] for g in touched])))
                        joined[key, asset] = fault
                    else:
                        groups.append((key, part))
                        for a in part:
                            joined[key, a] = min(i for i, f in faults.items() if f == (key, a, None))
        elif known and closed is not None and joined.get((key, asset)) == fault:
            del joined[key, asset]
            group = next(g for g in groups if g[0] == key and asset in g[1])
            groups.remove(group)
            rest = group[1] - {asset}
            new = [p & rest for p in parts(street, key) if p & rest]
            if not new:
                for a in rest:
                    del joined[key, a]
            elif len(new) == 1:
                groups.append((key, rest))
            else:
                groups += [(key, p) for p in new]
                if rest - set().union(*new):
                    groups.append((key, rest - set().union(*new)))
    return {(key, a, joined[key, a], tuple(sorted(members))) for key, members in groups for a in members}


def _found(members):
    return {(r.error_key, r.asset_id, r.fault_id, tuple(r.group_asset_ids)) for r in members.collect()}


def test_random_changes(spark):
    """Two crossing streets; faults open, close, reopen, move and change key, and one asset in seven has no street."""
    rng = random.Random(3)
    edges = {(s, a, a + 1) for s in (1, 2) for a in range(s * 20, s * 20 + 14)} | {(1, 25, 45), (2, 25, 45), (2, 30, 50)}
    street_of = {a: a // 20 for a in range(20, 55) if a % 7}
    before = [(i, "LAMP", rng.randint(20, 34), None if i % 2 else 1) for i in range(12)]
    changes, known = [], {}
    for seq in range(700):
        fault = rng.choice([*known, seq + 100]) if rng.random() < 0.65 and known else seq + 100
        key, asset, _ = known.get(fault, (rng.choice(["LAMP", "DOOR"]), rng.choice([*range(20, 35), *range(40, 55)]), None))
        if rng.random() < 0.04:
            asset = rng.randint(20, 34)
        if rng.random() < 0.03:
            key = "DOOR"
        known[fault] = (key, asset, seq if rng.random() < 0.5 and fault in known else None)
        changes.append((seq, fault, *known[fault]))
        if known[fault][2] and rng.random() < 0.9:
            del known[fault]  # most faults end with their closing
    frame = spark.createDataFrame(changes, "seq long, id long, error_key string, asset_id long, closed_on long").repartition(4)
    members = street_group_members(
        frame, spark.createDataFrame(before, "id long, error_key string, asset_id long, closed_on long"),
        spark.createDataFrame([*edges], "street_id long, src long, dst long"),
        spark.createDataFrame([*street_of.items()], "asset_id long, street_id long"))
    expected = _model(changes, before, edges, street_of)
    assert _found(members) == expected and len(expected) > 10
