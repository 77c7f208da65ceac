"""Quantiles of large inputs are found range by range and stay exact."""

from __future__ import annotations

import numpy as np
import pytest

from ridepulse.functions.stats import exact_quantiles, value_at

COLUMNS = {
    "never repeats": "xxhash64(id) / 1e9",
    "one value holds most": "case when id % 10 < 8 then 5.0 else id end",
    "two values": "cast(id % 2 as double)",
    "with nulls": "case when id % 3 > 0 then sqrt(id) end",
}


@pytest.mark.parametrize("column", COLUMNS)
def test_narrowed_quantiles_are_exact(spark, column):
    df = spark.range(30_000).selectExpr(f"cast({COLUMNS[column]} as double) as x").repartition(8)
    probs = [0.25, 0.5, 1.0]
    names = [f"q{i}" for i in range(len(probs))]
    values = [r.x for r in df.collect() if r.x is not None]
    expected = np.quantile(values, probs)
    for limit in (0, 1 << 40):
        got = exact_quantiles(df, "x", probs, names, one_task_bytes=limit)
        assert got.columns == names and tuple(got.first()) == pytest.approx(tuple(expected), rel=1e-12)


def test_no_values(spark):
    assert tuple(exact_quantiles(spark.range(0).selectExpr("id as x"), "x", [0.5], ["m"], one_task_bytes=-1).first()) == (None,)
    assert value_at(spark.createDataFrame([(2.0,), (1.0,), (1.0,)], "_v double"), 1, 3) == (1.0, 2)
