"""Table operators on small rows built here, each checked against a brute-force answer."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerline.functions.segments import loyalty_segment
from ledgerline.operators import aggregates as agg
from ledgerline.operators import transforms as tx
from ledgerline.operators.components import connected_components
from ledgerline.operators.ranking import competition_rank


def test_drop_nulls_keeps_nan_and_empty(spark):
    df = spark.createDataFrame(
        [("a", 1.0), (None, 2.0), ("", float("nan")), ("b", None)], "k string, v double"
    )
    out = tx.drop_nulls(df, "k", "v").collect()
    assert sorted((r.k, "nan" if math.isnan(r.v) else r.v) for r in out) == [("", "nan"), ("a", 1.0)]
    assert tx.drop_nulls(df).count() == 4


def test_keep_first_matches_sorted_brute_force(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(600):
        key = rnd.choice([None, "k1", "k2", "k3", "hot"]) if i % 3 else "hot"
        ts = rnd.choice([None, 1, 2, 3])
        amt = rnd.choice([None, 5.0, 1.0, float("nan"), -2.0])
        rows.append((key, ts, amt, rnd.choice(["x", "y", None])))
    df = spark.createDataFrame(rows, "k string, ts int, amt double, s string").repartition(7)
    got = {r.k: (r.ts, r.amt, r.s) for r in tx.keep_first(df, ["k"], [("ts", "desc"), "amt", "s"]).collect()}

    def sort_key(r):
        _, ts, amt, s = r
        amt_key = (amt is None, 1 if amt is not None and math.isnan(amt) else 0, amt if amt is not None else 0)
        return (ts is None, -(ts or 0), amt_key, s is None, s or "")

    groups = defaultdict(list)
    for r in rows:
        groups[r[0]].append(r)
    want = {k: sorted(g, key=sort_key)[0][1:] for k, g in groups.items()}
    assert set(got) == set(want)
    for k in want:
        a, b = got[k], want[k]
        assert a[0] == b[0] and a[2] == b[2]
        assert (a[1] is None and b[1] is None) or (math.isnan(a[1]) and math.isnan(b[1])) or a[1] == b[1]


def test_keep_first_limits_each_key_before_the_shuffle(spark):
    df = spark.range(100).select((F.col("id") % 3).alias("k"), F.col("id").alias("v"))
    plan = tx.keep_first(df, ["k"], [("v", "desc")])._jdf.queryExecution().executedPlan().toString()
    before_shuffle = plan[plan.index("Exchange"):]
    assert "WindowGroupLimit" in before_shuffle and "Partial" in before_shuffle


def test_dedup_by_requires_keys(spark):
    df = spark.createDataFrame([(1,)], "a int")
    with pytest.raises(ValueError):
        tx.dedup_by(df, [])


def test_group_count_rejects_count_key_and_orders(spark):
    df = spark.createDataFrame([("b",), ("a",), ("a",), (None,), ("c",)], "count string")
    with pytest.raises(ValueError):
        agg.group_count(df, "count")
    df2 = df.withColumnRenamed("count", "k")
    rows = [(r.k, r["count"]) for r in agg.group_count(df2, "k").collect()]
    assert rows == [("a", 2), ("b", 1), ("c", 1), (None, 1)]


def test_group_count_distinct_counts_null_once(spark):
    df = spark.createDataFrame([("g", "a"), ("g", "a"), ("g", None), ("h", None)], "k string, v string")
    got = {r.k: r.n for r in agg.group_count_distinct(df, "k", "v", "n").collect()}
    assert got == {"g": 2, "h": 1}


def test_group_sum_null_group_and_all_null_total(spark):
    df = spark.createDataFrame([(None, 1.0), (None, 2.0), ("a", None)], "k string, v double")
    got = {r.k: r.total_v for r in agg.group_sum(df, "k", "v").collect()}
    assert got == {None: 3.0, "a": None}


def test_loyalty_segment_boundaries(spark):
    df = spark.createDataFrame([(-1,), (0,), (499,), (500,), (999,), (1000,), (None,)], "p int")
    got = [r.s for r in df.select(loyalty_segment(F.col("p")).alias("s")).collect()]
    assert got == ["Basic", "Basic", "Basic", "Standard", "Standard", "Premium", None]


def test_with_position_pairs_positions_with_sorted_values(spark):
    rnd = random.Random(3)
    vals = [rnd.choice([None, float("nan"), 1.0, 2.0, 2.0, 3.5, -1.0]) for _ in range(500)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "id int, v double").repartition(5)
    out = tx.with_position(df, [F.col("v").desc_nulls_last(), F.col("id")], "pos").collect()
    assert sorted(r.pos for r in out) == list(range(1, len(vals) + 1))

    def key(v):
        if v is None:
            return (2, 0)
        if math.isnan(v):
            return (0, 0)
        return (1, -v)

    expected = sorted(vals, key=key)
    by_pos = {r.pos: r.v for r in out}
    for p, v in enumerate(expected, start=1):
        got = by_pos[p]
        assert key(got) == key(v)


def test_competition_rank_matches_brute_force(spark):
    rnd = random.Random(11)
    rows = [(f"c{i}", rnd.choice([None, "X", "Y"]), rnd.choice([None, 1, 5, 5, 9, 0, -3])) for i in range(300)]
    df = spark.createDataFrame(rows, "id string, g string, v int")
    got = {r.id: r.rk for r in competition_rank(df, ["g"], "v", "rk").collect()}
    for cid, g, v in rows:
        if v is None:
            assert got[cid] is None
        else:
            assert got[cid] == 1 + sum(1 for _, g2, v2 in rows if g2 == g and v2 is not None and v2 > v)


def test_global_competition_rank_matches_brute_force(spark):
    rnd = random.Random(13)
    rows = [(f"p{i}", rnd.choice([None, 0, 3, 3, 7, 10, 10, 10, -2] + list(range(40)))) for i in range(500)]
    df = spark.createDataFrame(rows, "id string, v int").repartition(6)
    got = {r.id: r.rk for r in competition_rank(df, [], "v", "rk").collect()}
    for pid, v in rows:
        want = None if v is None else 1 + sum(1 for _, v2 in rows if v2 is not None and v2 > v)
        assert got[pid] == want


def _union_find_components(nodes, links):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_link = defaultdict(list)
    for n, lk in links:
        by_link[lk].append(n)
    for members in by_link.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp = defaultdict(list)
    for n in nodes:
        comp[find(n)].append(n)
    return {n: min(members) for members in comp.values() for n in members}


def test_connected_components_chains_and_hot_link(spark):
    nodes = [f"n{i:03d}" for i in range(120)]
    rnd = random.Random(5)
    links = [(f"n{i:03d}", f"chain{i // 2}") for i in range(0, 40)]  # pairs
    links += [(f"n{i:03d}", f"bridge{i}") for i in range(1, 39, 2)] + [(f"n{i + 1:03d}", f"bridge{i}") for i in range(1, 39, 2)]
    links += [(n, "hot") for n in nodes[60:100]]
    links += [(rnd.choice(nodes), f"r{rnd.randint(0, 30)}") for _ in range(40)]
    nodes_df = spark.createDataFrame([(n,) for n in nodes], "node string")
    links_df = spark.createDataFrame(links, "node string, link string")
    got = {r.node: r.comp for r in connected_components(nodes_df, links_df, "node", "link", "comp").collect()}
    assert got == _union_find_components(nodes, links)


def test_column_null_profile_and_table_stats(spark):
    df = spark.createDataFrame([(None, 1.0), ("", float("nan")), ("a", None)], "s string, d double")
    prof = {(r.table_name, r.column_name): (r.row_count, r.null_count)
            for r in agg.column_null_profile({"t": df}).collect()}
    assert prof == {("t", "s"): (3, 1), ("t", "d"): (3, 1)}
    stats = agg.table_stats({"t": df}).collect()
    assert [(r.table_name, r.row_count, r.column_count) for r in stats] == [("t", 3, 2)]


def test_connected_components_long_chain_converges(spark):
    n = 257
    nodes = [f"n{i:04d}" for i in range(n)]
    # A chain whose smallest node sits at one end: labels must travel the whole way.
    links = [(nodes[i], f"l{i}") for i in range(n - 1)] + [(nodes[i + 1], f"l{i}") for i in range(n - 1)]
    nodes_df = spark.createDataFrame([(x,) for x in reversed(nodes)], "node string")
    links_df = spark.createDataFrame(links, "node string, link string")
    got = connected_components(nodes_df, links_df, "node", "link", "comp")
    assert {r.comp for r in got.collect()} == {"n0000"}
