"""Estimated results within their stated bounds, and identity clusters against union-find, on real tables."""

from __future__ import annotations

import bisect
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from ledgerline import catalog
from ledgerline.plans import customers as cust
from ledgerline.plans import orders as ords
from ledgerline.plans import records as recs


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_customer_counts_within_five_percent(spark, data_root, scale):
    d = str(data_root / scale)
    exact = {r.region: r.customer_count for r in catalog.sales_summary(spark, d).collect()}
    approx = {r.region: r.approx_customers for r in catalog.approx_region_customer_counts(spark, d).collect()}
    assert approx.keys() == exact.keys()
    for region, n in exact.items():
        assert abs(approx[region] - n) <= 0.05 * n


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_quantiles_within_rank_error(spark, data_root, scale):
    d = str(data_root / scale)
    orders = catalog.table(spark, d, "sales_orders")
    clean = ords.clean_sales(orders).filter("region IS NOT NULL").select("region", "amount").collect()
    by_region = defaultdict(list)
    for r in clean:
        by_region[r.region].append(r.amount)
    got = {r.region: r for r in catalog.approx_amount_quantiles(spark, d).collect()}
    assert got.keys() == by_region.keys()
    for region, values in by_region.items():
        values.sort()
        n = len(values)
        row = got[region]
        assert row.orders == n
        for q, v in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            lo = bisect.bisect_left(values, v) + 1
            hi = bisect.bisect_right(values, v)
            assert hi >= lo, "estimate is not a value of the region"
            # Some rank r in [lo, hi] must satisfy |r/n - q| <= 1/100, in exact fractions;
            # a region too small to have any such rank only needs the nearest one.
            qf, tol = Fraction(q).limit_denominator(1000), Fraction(1, 100)
            feasible = [r for r in range(1, n + 1) if abs(Fraction(r, n) - qf) <= tol]
            if feasible:
                assert any(lo <= r <= hi for r in feasible)
            else:
                nearest = min(range(1, n + 1), key=lambda r: abs(Fraction(r, n) - qf))
                assert abs(Fraction(max(lo, min(hi, nearest)), n) - qf) <= abs(Fraction(nearest, n) - qf) + Fraction(1, n)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_top_products_bounds(spark, data_root, scale):
    d = str(data_root / scale)
    records = recs.loaded_sales_records(catalog.table(spark, d, "record_lines")).select("product_id").collect()
    n = len(records)
    exact = Counter(r.product_id for r in records)
    got = {r.product_id: r.approx_lines for r in catalog.approx_top_products(spark, d).collect()}
    for pid, c in exact.items():
        if c >= 0.01 * n:
            assert pid in got
        if c < 0.005 * n:
            assert pid not in got
    for pid, c in got.items():
        assert abs(c - exact[pid]) <= 0.005 * n


def _components(pairs, nodes):
    parent = {x: x for x in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for x in nodes:
        groups[find(x)].append(x)
    return {x: (min(g), len(g)) for g in groups.values() for x in g}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_identity_clusters_match_union_find(spark, data_root, scale):
    d = str(data_root / scale)
    latest = cust.latest_customer_accounts(catalog.table(spark, d, "customer_accounts")).collect()
    nodes = [r.customer_id for r in latest]
    by_key = defaultdict(list)
    for r in latest:
        if r.email is not None:
            e = r.email.strip().lower()
            if e:
                by_key["e:" + e].append(r.customer_id)
        if r.phone:
            by_key["p:" + r.phone].append(r.customer_id)
    pairs = [(ids[0], x) for ids in by_key.values() for x in ids[1:]]
    want = _components(pairs, nodes)
    got = {r.customer_id: (r.cluster_id, r.cluster_size)
           for r in catalog.customer_identity_clusters(spark, d).collect()}
    assert got == want
