"""How likely insurers are to deny procedure lines, learned from what they denied before.

A line's attributes are hashed into a vector of fixed size, so any number of procedures or insurers fits, and a value
not seen before simply adds nothing.  The model is a logistic regression fitted by Spark over all earlier lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysplit.functions.times import ts
from paysplit.operators.denials import insurer_denials

#: Attributes that are known when a line is billed.  None tells about its returns, audits or payouts.
CATEGORIES = ["insurer_id", "establishment_id", "encounter_type", "category_id", "proc_classification", "proc_type_id",
              "proc_group_id", "proc_code", "sector_id", "specialty_id", "role", "fee_code_raw", "executor_id"]
AMOUNTS = ["quantity", "proc_value"]
HASHED_FEATURES = 1 << 14
#: Strength of the pull towards the average line; rare values of an attribute move a score little.
PENALTY = 0.02
#: Probabilities stay so far from 0 and 1.
MARGIN = 1e-6


def risk_features(lines: DataFrame, accounts: DataFrame, encounters: DataFrame) -> DataFrame:
    """Every line with the attributes that the model sees: text, NULL as a value of its own, and amounts on a log scale."""
    rows = (
        lines.select("line_id", "account_id", "encounter_id", "performed_at", *[
            c for c in CATEGORIES + AMOUNTS if c not in ("establishment_id", "encounter_type", "category_id")])
        .join(accounts.select("account_id", "establishment_id", "category_id"), "account_id", "left")
        .join(encounters.select("encounter_id", "encounter_type"), "encounter_id", "left")
    )
    logs = {c: F.log1p(F.greatest(F.coalesce(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0))) for c in AMOUNTS}
    return rows.select("line_id", "performed_at", *[F.coalesce(F.col(c).cast("string"), F.lit("none")).alias(c)
                                                    for c in CATEGORIES], *[v.alias(c) for c, v in logs.items()])


def denial_risk(lines: DataFrame, accounts: DataFrame, encounters: DataFrame, returns: DataFrame, codes: DataFrame,
                cutoff: dt.datetime) -> DataFrame:
    """Probability of denial of each line performed at or after ``cutoff``, and whether an insurer denied it since.

    The model learns from all lines performed earlier and from returns that arrived before ``cutoff``.  When none or all
    of these lines were denied, every line gets their share.  ``denied`` (S or N) only serves to judge the scores.
    """
    features = risk_features(lines, accounts, encounters)

    def denied(known: DataFrame) -> DataFrame:
        return insurer_denials(known, codes).select("line_id").distinct().withColumn("_denied", F.lit(1.0))

    past = features.filter(F.col("performed_at") < ts(cutoff)).join(
        denied(returns.filter(F.col("returned_at") < ts(cutoff))), "line_id", "left").withColumn(
        "label", F.coalesce("_denied", F.lit(0.0)))
    new = features.filter(F.col("performed_at") >= ts(cutoff)).join(denied(returns), "line_id", "left").withColumn(
        "denied", F.when(F.col("_denied").isNotNull(), "S").otherwise("N"))
    share = past.agg(F.avg("label")).first()[0] or 0.0
    if 0 < share < 1:
        model = Pipeline(stages=[
            FeatureHasher(inputCols=CATEGORIES + AMOUNTS, outputCol="features", numFeatures=HASHED_FEATURES),
            LogisticRegression(regParam=PENALTY, standardization=False, maxIter=50),
        ]).fit(past)
        chance = vector_to_array(F.col("probability"))[1]
        new = model.transform(new).withColumn("chance", chance)
    else:
        new = new.withColumn("chance", F.lit(share))
    inside = F.greatest(F.lit(MARGIN), F.least(F.lit(1 - MARGIN), F.col("chance")))
    return new.select("line_id", inside.alias("probability"), "denied")
