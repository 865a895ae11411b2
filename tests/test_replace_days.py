"""Replacing days of a dated table."""

import datetime as dt

import pytest
from pyspark.sql.types import DateType, StringType

from adrank import schemas
from adrank.sources import lake

D1, D2, D3 = (dt.date(2024, 5, day) for day in (1, 2, 3))
SCHEMA = schemas.struct_of(("advertiser_id", StringType()), ("date", DateType()))


def test_replaces_and_clears_exactly_the_days(spark, scratch):
    path = f"{scratch}/table"
    held = lambda: sorted((r.advertiser_id, r.date) for r in lake.read_partitioned(spark, path, SCHEMA).collect())
    rows = lambda *r: spark.createDataFrame(list(r), SCHEMA)
    assert lake.replace_days(rows(("a", D1), ("b", D2), ("c", D3)), path, [D1, D2, D3]) == []
    assert lake.replace_days(rows(("d", D1)), path, [D1, D2]) == [D2]
    assert held() == [("c", D3), ("d", D1)]
    with pytest.raises(ValueError, match="outside the requested days"):
        lake.replace_days(rows(("e", D1), ("f", D3)), path, [D1])
    assert held() == [("c", D3), ("d", D1)]
    assert lake.replace_days(rows(), path, [D1]) == [D1]
    assert lake.replace_days(rows(("x", D3)).where("false"), path, [D2]) == [D2]
    assert held() == [("c", D3)]
