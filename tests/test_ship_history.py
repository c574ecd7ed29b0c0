"""Ship histories against a plain count over all pairs of records."""

import random
from datetime import datetime, timedelta

import pytest

from tabforge.plans.ship_history import ship_history

START = datetime(2020, 1, 1)
RECORD = "PassengerId long, voyage_id long, recorded_at timestamp_ntz"


@pytest.mark.parametrize("busy", [0.0, 0.9])
def test_history_equals_brute_force(spark, busy):
    rng = random.Random(5)
    # Made-up sailings; two spellings of one ship, and sailing 9 is in no list.
    ships = {0: "Aurora", 1: "AURORA ", 2: "Borea", 3: "Clio"}
    departed = {v: START + timedelta(days=rng.randint(0, 9), hours=rng.randint(0, 3)) for v in ships}
    rows = [(i, 0 if rng.random() < busy else rng.choice([0, 1, 2, 3, 9]),
             START + timedelta(hours=rng.randint(0, 240)), rng.choice([0, 1])) for i in range(400)]
    train, score = rows[:300], rows[300:]
    name = {v: s.strip().lower() for v, s in ships.items()}
    want = set()
    for i, (key, voyage, at, _) in enumerate(rows):
        past = [r[3] for r in train if voyage in name and name.get(r[1]) == name[voyage]
                and max(r[2], departed[r[1]]) < at]
        want.add(("train" if i < 300 else "score", key, voyage, at, len(past), sum(past),
                  sum(past) / len(past) if past else None))
    got = ship_history(
        spark.createDataFrame(train + train[:20], f"{RECORD}, Survived int"),
        spark.createDataFrame([r[:3] for r in score + score[:5]], RECORD),
        spark.createDataFrame([(v, ships[v], departed[v]) for v in ships],
                              "voyage_id long, ship_name string, departed_at timestamp_ntz")).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want
