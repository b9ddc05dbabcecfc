"""Approximate route analytics stay within their stated error of a brute-force answer."""

import math


from fareplane.plans import reports

from .conftest import duck


def test_percentiles_within_rank_error(spark, tables_dir):
    got = reports.route_price_percentiles_approx(spark, tables_dir).collect()
    con = duck(tables_dir)
    prices = {}
    for o, d, p in con.execute(
        "SELECT upper(origin), upper(dest), CAST(price_usd AS DOUBLE) FROM raw_fares WHERE price_usd IS NOT NULL"
    ).fetchall():
        prices.setdefault((o, d), []).append(p)
    for r in got:
        ps = sorted(prices[(r.origin, r.dest)])
        n = len(ps)
        assert r.n == n
        for q, v in ((0.5, r.p50_price), (0.9, r.p90_price)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(ps) if x == v]
            assert ranks, "estimate must be a price of the route"
            assert min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_distinct_series_within_five_percent(spark, tables_dir):
    got = {r.origin: (r.rows, r.series_estimate) for r in reports.distinct_series_approx(spark, tables_dir).collect()}
    con = duck(tables_dir)
    exact = con.execute(
        """SELECT upper(origin), count(*), count(DISTINCT CASE WHEN dest IS NOT NULL AND depart_date IS NOT NULL
                                                   THEN (upper(dest), depart_date) END)
           FROM raw_fares WHERE price_usd IS NOT NULL GROUP BY 1"""
    ).fetchall()
    assert len(exact) == len(got)
    for origin, rows, n in exact:
        est_rows, est = got[origin]
        assert est_rows == rows
        assert abs(est - n) <= 0.05 * n
