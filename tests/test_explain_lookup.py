"""Looking up the weights of categories."""

from tabforge.operators.explain import weight_of


def test_every_token_finds_its_own_weight(spark):
    weights = {f"v:é{i}": i / 8 for i in range(1, 60)}
    rows = spark.createDataFrame([(t,) for t in [*weights, "v:unknown", "missing"]], "token string")
    found = dict(rows.select("token", weight_of(rows["token"], weights)).collect())
    assert found == weights | {"v:unknown": 0.0, "missing": 0.0}
    assert rows.select(weight_of(rows["token"], {})).distinct().collect() == [(0.0,)]
