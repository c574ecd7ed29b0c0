"""A table function as a step before the preprocessing."""

from tabforge.plans.survival_model import apply_function_stage


def test_vectors_are_no_longer_than_their_entries(spark, small):
    rows = apply_function_stage(spark, small).collect()
    assert rows
    for row in rows:
        places = [entry["position"] for entry in row["features"]]
        assert 0 < len(places) <= 11 and places == sorted(set(places))
        assert all(entry["value"] != 0 for entry in row["features"])
