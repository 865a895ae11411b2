"""JSON documents parse to the records and statistics computed independently."""

import json
import math

import pytest

from adrank import jobs, sqlspec
from compare import duckdb_rows
from conftest import TABLES, data_dir


def close(a, b):
    if isinstance(a, float) or isinstance(b, float):
        return a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9)
    return a == b


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_recommendations_json(spark, folder):
    tables = data_dir(folder)
    rows = duckdb_rows(tables, TABLES, sqlspec.statement("recommendations_ctr"))
    expected: dict = {}
    for adv, model, prod, ctr, views, day in rows:
        expected.setdefault(adv, []).append({"advertiser_id": adv, "model": model,
                                             "product_id": prod, "ctr": ctr, "views": views,
                                             "date": day.isoformat()})
    for recs in expected.values():
        recs.sort(key=lambda r: r["product_id"])
        recs.sort(key=lambda r: -r["ctr"])
    got = {r.advertiser_id: json.loads(r.body)
           for r in jobs.recommendations_json(spark, tables).collect()}
    assert set(got) == set(expected)
    for adv, recs in expected.items():
        assert len(got[adv]) == len(recs)
        for g, e in zip(got[adv], recs):
            assert set(g) == set(e) and all(close(g[k], e[k]) for k in e)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stats_json(spark, folder):
    tables = data_dir(folder)

    def q(name):
        return duckdb_rows(tables, TABLES, sqlspec.statement(name))

    (mv_p, mv_n), = q("most_viewed_product")
    (hc_p, hc_v), = q("highest_avg_ctr_product")
    (hd_d, hd_n), = q("highest_views_day")
    days = {d.isoformat(): v for d, v in q("avg_ctr_by_day")}
    doc = json.loads(jobs.stats_json(spark, tables).first().stats)
    assert doc["most_viewed_product"] == {mv_p: mv_n}
    assert list(doc["highest_avg_ctr_product"]) == [hc_p]
    assert close(doc["highest_avg_ctr_product"][hc_p], hc_v)
    assert doc["highest_views_day"] == {hd_d.isoformat(): hd_n}
    assert set(doc["avg_ctr_day"]) == set(days)
    assert all(close(doc["avg_ctr_day"][k], v) for k, v in days.items())
