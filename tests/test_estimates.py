"""Approximate, sampled and learned jobs against exact brute-force answers."""

import math

import numpy as np
import pandas as pd
import pytest

from adrank import jobs
from compare import duckdb_rows
from conftest import TABLES, data_dir

DAYFN = ("CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
         "THEN try_strptime(date, '%Y-%m-%d')::DATE END")
COUNTED_ADS = f"""
  SELECT advertiser_id, product_id, type, {DAYFN} AS date FROM ads_views
  WHERE advertiser_id IN (SELECT advertiser_id FROM advertiser_ids) AND product_id IS NOT NULL
    AND {DAYFN} IS NOT NULL"""


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    return data_dir(request.param)


def test_approx_distinct_within_five_percent(spark, tables):
    exact = dict(((d, a), n) for d, a, n in duckdb_rows(tables, TABLES, f"""
        SELECT date, advertiser_id, count(DISTINCT product_id) FROM ({COUNTED_ADS}) GROUP BY ALL"""))
    got = {(r.date, r.advertiser_id): r.approx_products
           for r in jobs.approx_distinct_products(spark, tables).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= max(0.05 * n, 1), (k, got[k], n)


def test_ctr_quantiles_rank_within_tolerance(spark, tables):
    values = duckdb_rows(tables, TABLES, f"""
        WITH c AS ({COUNTED_ADS}),
        g AS (SELECT date, advertiser_id, product_id,
                     count(*) FILTER (WHERE type = 'impression') AS i,
                     count(*) FILTER (WHERE type = 'click') AS k
              FROM c GROUP BY ALL)
        SELECT advertiser_id, k::DOUBLE / i FROM g WHERE i >= 1""")
    by_adv: dict = {}
    for a, v in values:
        by_adv.setdefault(a, []).append(v)
    got = {r.advertiser_id: r for r in jobs.approx_ctr_quantiles(spark, tables).collect()}
    assert set(got) == set(by_adv)
    for a, vals in by_adv.items():
        vals = sorted(vals)
        n = len(vals)
        assert got[a].n == n
        slack = max(1, int(0.01 * n))
        for q, v in ((0.5, got[a].ctr_p50), (0.9, got[a].ctr_p90)):
            target = math.ceil(q * n)
            lo, hi = max(1, target - slack), min(n, target + slack)
            assert v in vals[lo - 1:hi], (a, q, v)


def test_heavy_hitters_bounds(spark, tables):
    rows = duckdb_rows(tables, TABLES, f"""
        SELECT advertiser_id, product_id, count(*) FROM product_views
        WHERE advertiser_id IN (SELECT advertiser_id FROM advertiser_ids)
          AND product_id IS NOT NULL AND {DAYFN} IS NOT NULL GROUP BY ALL""")
    total = sum(n for _, _, n in rows)
    exact = {(a, p): n for a, p, n in rows}
    got = {(r.advertiser_id, r.product_id): r.approx_views
           for r in jobs.approx_heavy_hitter_products(spark, tables).collect()}
    for key, n in exact.items():
        if n >= 0.005 * total:
            assert key in got
    for key, v in got.items():
        assert exact[key] >= 0.004 * total
        assert abs(v - exact[key]) <= 0.001 * total


def test_sampled_ctr_is_close_to_exact(spark, tables):
    exact = {(d, a): (i, k) for d, a, i, k in duckdb_rows(tables, TABLES, f"""
        SELECT date, advertiser_id, count(*) FILTER (WHERE type = 'impression'),
               count(*) FILTER (WHERE type = 'click') FROM ({COUNTED_ADS}) GROUP BY ALL""")}
    got = jobs.sampled_ctr_estimate(spark, tables).toPandas()
    assert set(zip(got.date, got.advertiser_id)) <= set(exact)
    est = got.est_impressions.sum()
    true = sum(i for i, _ in exact.values())
    assert abs(est - true) / true < 0.05  # 10% sample of tens of thousands of rows
    overall_true = sum(k for _, k in exact.values()) / true
    overall_est = got.sample_clicks.sum() / got.sample_impressions.sum()
    assert abs(overall_est - overall_true) < 0.01


def test_smoothed_ranking_matches_pandas(spark, tables):
    c = pd.DataFrame(duckdb_rows(tables, TABLES, f"""
        SELECT date, advertiser_id, product_id,
               count(*) FILTER (WHERE type = 'impression') AS n,
               count(*) FILTER (WHERE type = 'click') AS k
        FROM ({COUNTED_ADS}) GROUP BY ALL"""), columns=["date", "adv", "prod", "n", "k"])
    c = c[c.n >= 1].copy()
    c["rate"] = np.minimum(c.k / c.n, 1.0)
    pri = c.groupby("adv").rate.agg(m="mean", v=lambda s: s.var(ddof=0)).reset_index()
    ok = (pri.v > 0) & (pri.v < pri.m * (1 - pri.m))
    pri["s"] = np.where(ok, pri.m * (1 - pri.m) / pri.v.where(pri.v > 0, 1) - 1, 0.0)
    c = c.merge(pri, on="adv")
    c["sm"] = (c.k + c.m * c.s) / (c.n + c.m * c.s + (1 - c.m) * c.s)
    c = c.sort_values(["date", "adv", "sm", "prod"], ascending=[True, True, False, True])
    top = c.groupby(["date", "adv"]).head(20)
    exp = {(r.date, r.adv, r.prod): r.sm for r in top.itertuples()}
    got = {(r.date, r.advertiser_id, r.product_id): r.smoothed_ctr
           for r in jobs.top_ctr_smoothed(spark, tables).collect()}
    assert set(got) == set(exp)
    assert all(abs(got[k] - exp[k]) < 1e-9 for k in exp)


def test_forecast_matches_pandas(spark, tables):
    rows = duckdb_rows(tables, TABLES, f"""
        SELECT advertiser_id, product_id, {DAYFN} AS d, count(*) FROM product_views
        WHERE advertiser_id IN (SELECT advertiser_id FROM advertiser_ids)
          AND product_id IS NOT NULL AND {DAYFN} BETWEEN DATE '2024-05-01' AND DATE '2024-05-31'
        GROUP BY ALL""")
    import datetime as dt
    end = dt.date(2024, 5, 31)
    norm = sum(0.7 ** i for i in range(31))
    exp: dict = {}
    for a, p, d, n in rows:
        exp[(a, p)] = exp.get((a, p), 0.0) + 0.7 ** (end - d).days * n / norm
    got = {(r.advertiser_id, r.product_id): r.forecast_views
           for r in jobs.views_forecast_next_day(spark, tables).collect()}
    assert set(got) == set(exp)
    assert all(abs(got[k] - exp[k]) < 1e-9 for k in exp)


def test_click_model_beats_chance_on_held_out_rows(spark):
    out = jobs.ctr_click_model(spark, data_dir("sf0.01")).toPandas()
    assert out.heldout_auc.iloc[0] > 0.6
    assert (out.predicted_ctr > 0).all() and (out.impressions > 0).all()


def test_segments_cover_every_product_once(spark):
    out = jobs.product_segments(spark, data_dir("sf0.01")).toPandas()
    assert not out.duplicated(["advertiser_id", "product_id"]).any()
    assert set(out.segment) <= {0, 1, 2, 3} and out.segment.nunique() >= 2
