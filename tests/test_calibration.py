import math

from pyspark.sql import functions as F

from tabforge.operators import model as MD
from tabforge.plans import scoring
from tabforge.plans.survival_model import split_labelled, stored_model


def test_calibration_bands_match_brute_force(spark, small):
    got = {round(r.band_start, 6): (r.n_rows, r.mean_probability, r.observed_rate)
           for r in scoring.calibration_by_band(spark, small).collect()}
    pipeline, inputs, _ = stored_model(spark, small)
    split = split_labelled(spark, small)
    n = split.count()
    test = split.where(F.col("split") == "test")
    rows = MD.score(pipeline, test, inputs, with_probability=True) \
        .select("probability", "Survived").collect()
    assert len(rows) == math.ceil(n / 5) == sum(v[0] for v in got.values())
    bands = {}
    for r in rows:
        b = min(int(math.floor(r.probability * 10)), 9)
        bands.setdefault(b, []).append((r.probability, r.Survived))
    for b, members in bands.items():
        count, mean_p, rate = got[round(b / 10, 6)]
        assert count == len(members)
        assert math.isclose(mean_p, sum(p for p, _ in members) / len(members), rel_tol=1e-9)
        assert math.isclose(rate, sum(y for _, y in members) / len(members), rel_tol=1e-9)
