import numpy as np
import pytest

from demandflow.operators.quantiles import exact_quantiles, trimmed_median

CASES = {
    "few low values among ties": [*range(10), *[100.0] * 4990],
    "no ties": list(np.random.default_rng(1).normal(size=3001)),
    "many ties": list(np.random.default_rng(2).integers(0, 9, 2000).astype(float)),
    "one value": [3.5],
}


@pytest.mark.parametrize("name", CASES)
def test_quantiles_over_many_partitions(spark, name):
    values = np.array(CASES[name], float)
    df = spark.createDataFrame([(float(v),) for v in values] + [(None,)], "v double").repartition(7)
    got = exact_quantiles(df, "v", [0.0, 0.05, 0.5, 0.95, 1.0])
    assert all(got[q] == pytest.approx(np.quantile(values, q)) for q in got)
    low, high = np.quantile(values, [0.05, 0.95])
    kept = values[(values >= low) & (values <= high)]
    assert trimmed_median(df, "v") == (pytest.approx(np.median(kept)), len(kept))


def test_no_values(spark):
    df = spark.createDataFrame([(None,)], "v double")
    assert exact_quantiles(df, "v", [0.5]) == {0.5: None} and trimmed_median(df, "v") == (None, 0)
