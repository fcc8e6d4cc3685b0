import random
from collections import deque

from pyspark.sql import functions as F

from gridwatch.operators.graph import connected_components, nearest_sources
from gridwatch.operators.numbering import along_keys, number_in_order, previous_value, running_total


def test_components_of_long_chain_and_cycles(spark):
    chain = [(i, i + 1) for i in range(1, 400)]
    cycle = [(1000, 1001), (1001, 1002), (1002, 1000)]
    star = [(2000, 2000 + k) for k in range(1, 50)]
    edges = spark.createDataFrame([("a", s, d) for s, d in chain + cycle + star] + [("b", 5, 6)],
                                  "g string, src long, dst long")
    got = {(r.g, r.node): r.component for r in connected_components(edges, ["g"]).collect()}
    assert all(got[("a", i)] == 1 for i in range(1, 401))
    assert {got[("a", n)] for n in (1000, 1001, 1002)} == {1000}
    assert all(got[("a", 2000 + k)] == 2000 for k in range(50))
    assert got[("b", 5)] == 5 and got[("b", 6)] == 5
    assert len(got) == 400 + 3 + 50 + 2


def test_components_when_tasks_hold_few_edges(spark):
    """Nodes are structs, chains run through shuffled ids, and no task sees a whole component."""
    rnd = random.Random(3)
    order = rnd.sample(range(3000), 3000)
    chains = {"w": order[:1500], "x": order[1500:2900], "y": order[2900:]}
    rows = [(k, (a, 1), (b, 1)) for k, ids in chains.items() for a, b in zip(ids, ids[1:])]
    rnd.shuffle(rows)
    node = "struct<asset_id: bigint, ep: bigint>"
    edges = spark.createDataFrame(rows + rows[:100], f"g string, src {node}, dst {node}")
    got = {(r.g, r.node.asset_id): r.component.asset_id for r in connected_components(edges, ["g"], forest_edges=64).collect()}
    assert got == {(k, i): min(ids) for k, ids in chains.items() for i in ids}


def test_components_of_small_pieces_need_no_rounds(spark, monkeypatch):
    """Few nodes are seen by more than one task, and their edges fit one task."""
    from gridwatch.operators import graph

    rounds, large_star = [], graph._large_star
    monkeypatch.setattr(graph, "_large_star", lambda *a: rounds.append(1) or large_star(*a))
    edges = spark.createDataFrame([(i, i + 1) for i in range(16000) if i % 4 != 3], "src long, dst long")
    got = {r.node: r.component for r in connected_components(edges, forest_edges=5000).collect()}
    assert got == {i: i - i % 4 for i in range(16000)}
    few = spark.createDataFrame([(i, i + 1) for i in range(400)], "src long, dst long").repartition(8)
    assert {r.component for r in connected_components(few).collect()} == {0}
    assert not rounds


def test_nearest_sources_equals_python_bfs(spark):
    edges = [(i, i + 1) for i in range(1, 60)] + [(10, 100), (100, 101), (200, 201)]
    sources = [1, 30, 101]
    df = spark.createDataFrame(edges, "src long, dst long")
    src = spark.createDataFrame([(s,) for s in sources], "node long")
    got = {r.node: (r.hops, r.nearest_source) for r in nearest_sources(df, src).collect()}
    adj = {}
    for a, b in edges:
        adj.setdefault(a, set()).add(b)
        adj.setdefault(b, set()).add(a)
    expected = {}
    for node in adj:
        dist, seen, todo = {}, {node}, deque([(node, 0)])
        while todo:
            v, d = todo.popleft()
            if v in sources:
                dist.setdefault(d, []).append(v)
            for w in adj[v]:
                if w not in seen:
                    seen.add(w)
                    todo.append((w, d + 1))
        if dist:
            d = min(dist)
            expected[node] = (d, min(dist[d]))
    assert got == expected


def test_search_keeps_few_pairs_of_each_node(spark, monkeypatch):
    """On a square grid a node has 12 others within two steps, however large the grid."""
    from gridwatch.operators import graph

    written, within_reach = [], graph.within_reach
    monkeypatch.setattr(graph, "within_reach", lambda *a: written.append(within_reach(*a)) or written[-1])
    side = 15
    edges = [(i, i + 1) for i in range(side * side) if i % side < side - 1] + [(i, i + side) for i in range(side * (side - 1))]
    found = nearest_sources(spark.createDataFrame(edges, "src long, dst long"), spark.createDataFrame([(0,)], "node long"))
    assert {r.node: r.hops for r in found.collect()} == {i: i // side + i % side for i in range(side * side)}
    assert written[0].count() <= 12 * side * side


def test_number_in_order_is_dense_and_ordered(spark):
    names = [f"street {i:04d}" for i in range(500)]
    df = spark.createDataFrame([(n,) for n in reversed(names)], "name string")
    got = sorted((r.n, r.name) for r in number_in_order(df, ["name"], "n", start=11).collect())
    assert got == [(11 + i, n) for i, n in enumerate(names)]


def test_blocked_running_totals_equal_plain_python(spark):
    """Running sum and max and the previous value, computed on blocks of
    three order values, equal a plain loop over each key; one key is hot."""
    rnd = random.Random(7)
    rows = [("hot", t, rnd.randint(-3, 5)) for t in rnd.sample(range(500), 300)]
    rows += [("cold", t, rnd.randint(-3, 5)) for t in (4, 40, 41)] + [("single", 9, 2)]
    df = spark.createDataFrame(rows, "k string, t long, v long")
    block = F.expr("t div 3")
    got = running_total(df, ["k"], ["t"], {"s": "v"}, block)
    got = running_total(got, ["k"], ["t"], {"m": "v"}, block, how="max")
    got = previous_value(got, ["k"], "t", "p", block)
    got = {(r.k, r.t): (r.s, r.m, r.p) for r in got.collect()}
    expected = {}
    for k in {r[0] for r in rows}:
        total, top, prev = 0, None, None
        for _, t, v in sorted(r for r in rows if r[0] == k):
            total += v
            top = v if top is None else max(top, v)
            expected[(k, t)] = (total, top, prev)
            prev = t
    assert got == expected


def test_only_hot_keys_are_cut_into_blocks(spark):
    """Two chained totals; the window over the blocks of a key sees the hot key alone."""
    rnd = random.Random(11)
    rows = [(k, t, rnd.choice((-1, 1))) for k, n in (("hot", 300), ("cold", 40), (None, 5)) for t in range(n)]
    df = spark.createDataFrame(rows, "k string, t long, v long")
    seen = []

    def chained(rows, total):
        seen.append({r.k for r in rows.select("k").distinct().collect()})
        return total(total(rows, {"s": "v"}), {"s2": "s"})

    got = {(r.k, r.t): (r.s, r.s2) for r in along_keys(df, ["k"], ["t"], F.expr("t div 3"), chained, most_rows=100).collect()}
    assert seen == [{"cold"}, {"hot"}]
    expected = {}
    for key in ("hot", "cold"):
        s = s2 = 0
        for _, t, v in (r for r in rows if r[0] == key):
            s += v
            s2 += s
            expected[key, t] = (s, s2)
    assert got == expected
