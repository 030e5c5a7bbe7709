"""The induction model learns a signal when there is one: candidates made up
for the test, where long careers with many hits and awards get inducted."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from dugout.plans.model import hall_of_fame_induction_model
from tests.build import tables


def test_beats_majority_class_on_held_out_ballots(spark):
    rng = random.Random(3)
    hof, bat, awards = [], [], []
    for i in range(400):
        pid = f"c{i:03d}"
        strong = rng.random() < 0.3
        first = 1950 + (i % 60)
        for k in range(rng.randint(1, 3)):
            hof.append({"playerid": pid, "yearid": first + k, "votedby": "Writers",
                        "inducted": "Y" if (strong and k == 0) else "N", "category": "Player"})
        hits = rng.randint(1800, 3200) if strong else rng.randint(200, 1700)
        bat.append({"playerid": pid, "yearid": first - 6, "stint": 1, "teamid": "T",
                    "g": hits // 2, "ab": hits * 3, "h": hits, "hr": hits // 10})
        if strong and rng.random() < 0.7:
            awards.append({"playerid": pid, "awardid": "Most Valuable Player",
                           "yearid": first - 8, "role": "player"})
    t = tables(spark, halloffame=hof, batting=bat, awards=awards)
    out = hall_of_fame_induction_model(t, holdout_from=1995)
    held = out.where(F.col("split") == "holdout")
    acc, base = held.agg(F.avg((F.col("predicted") == F.col("inducted")).cast("double")),
                         F.avg("inducted")).first()
    assert held.count() > 50
    assert acc > max(base, 1 - base) + 0.05
