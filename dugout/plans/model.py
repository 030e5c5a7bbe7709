"""Chance of induction into the hall of fame, learned from career records.

Features are per-candidate career totals from batting, pitching and awards;
the label is whether the candidate was ever inducted.  Candidates whose
first ballot came before ``holdout_from`` train the model; later ones are
held out and scored, which is how the model would be used on new ballots.
Training is Spark ML's logistic regression, whose gradient sums run as
distributed aggregates; features are assembled by joins on the player id
after each source is reduced to one row per player.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.sources import TableSet

BATTING_FEATURES = ["b_seasons", "b_g", "b_ab", "b_h", "b_hr", "b_rbi", "b_sb", "b_bb"]
PITCHING_FEATURES = ["p_seasons", "p_w", "p_l", "p_so", "p_ipouts", "p_sv", "p_er"]
AWARD_FEATURES = ["awards", "award_kinds"]
FEATURES = BATTING_FEATURES + PITCHING_FEATURES + AWARD_FEATURES + ["b_avg", "p_era"]


def candidate_features(t: TableSet) -> DataFrame:
    """One row per hall-of-fame candidate: label, first ballot year and features."""
    h = t.halloffame.groupBy("playerid").agg(
        F.min("yearid").alias("first_ballot"),
        F.max((F.col("inducted") == "Y").cast("int")).alias("inducted"))
    b = t.batting.groupBy("playerid").agg(
        F.count_distinct("yearid").alias("b_seasons"),
        *[F.sum(c).alias(f"b_{c}") for c in ["g", "ab", "h", "hr", "rbi", "sb", "bb"]])
    p = t.pitching.groupBy("playerid").agg(
        F.count_distinct("yearid").alias("p_seasons"),
        *[F.sum(c).alias(f"p_{c}") for c in ["w", "l", "so", "ipouts", "sv", "er"]])
    a = (t.awards.where(F.col("role") == "player").groupBy("playerid")
                 .agg(F.count(F.lit(1)).alias("awards"),
                      F.count_distinct("awardid").alias("award_kinds")))
    x = h.join(b, "playerid", "left").join(p, "playerid", "left").join(a, "playerid", "left")
    x = x.fillna(0, subset=BATTING_FEATURES + PITCHING_FEATURES + AWARD_FEATURES)
    return x.select(
        "playerid", "first_ballot", F.coalesce("inducted", F.lit(0)).cast("double").alias("label"),
        *[F.col(c).cast("double").alias(c) for c in
          BATTING_FEATURES + PITCHING_FEATURES + AWARD_FEATURES],
        F.coalesce(F.try_divide(F.col("b_h").cast("double"), F.col("b_ab")), F.lit(0.0))
        .alias("b_avg"),
        F.coalesce(F.try_divide(27.0 * F.col("p_er"), F.col("p_ipouts")), F.lit(0.0))
        .alias("p_era"))


def hall_of_fame_induction_model(t: TableSet, holdout_from: int = 1990,
                                 reg: float = 0.01) -> DataFrame:
    """Induction probability for every candidate, from a model trained on
    candidates first balloted before ``holdout_from``.

    Columns: playerid, first_ballot, split ('train' or 'holdout'), inducted
    (the label), probability, predicted (probability >= 0.5).
    """
    # Every optimizer step passes over the training features, so they are kept
    # after the first computation instead of re-joined; the copy is released
    # once the model is trained (scoring recomputes the features once).
    x = candidate_features(t).persist()
    train = x.where(F.col("first_ballot") < holdout_from)
    # The regression standardises features itself, so no separate scaling pass.
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg,
                           maxIter=50, tol=1e-4, standardization=True),
    ])
    try:
        model = pipeline.fit(train)
    finally:
        x.unpersist()
    scored = model.transform(x)
    prob = vector_to_array("probability")[1]
    return scored.select(
        "playerid", "first_ballot",
        F.when(F.col("first_ballot") < holdout_from, "train").otherwise("holdout").alias("split"),
        F.col("label").cast("int").alias("inducted"),
        prob.alias("probability"),
        (prob >= 0.5).cast("int").alias("predicted"))
