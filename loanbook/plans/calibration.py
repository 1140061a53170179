"""Default probabilities that match observed default rates.

A classifier's scores rank loans well but are off in level.  Past scores are cut
into equal bands; the observed rate of each band, forced to rise with the score,
turns a score into a probability.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.config import ReportConfig
from loanbook.plans import models
from loanbook.sources.tables import LoanTables


def _with_band(df: DataFrame, column: str, bands: int) -> DataFrame:
    """Number each row's band of ``column`` from 0; equal values share a band."""
    shares = [i / bands for i in range(1, bands)]
    cuts = df.agg(F.percentile_approx(column, shares, 100 * bands).alias("cuts")).first().cuts or []
    return df.withColumn("band", sum((F.col(column) > F.lit(c)).cast("int") for c in sorted(set(cuts))) + F.lit(0))


def fit(scored: DataFrame, bands: int = 20):
    """The relation of ``score`` to ``label`` as a rising line through ``bands`` observed rates.

    Each band counts as having one more loan, which defaults at the overall
    rate, so a band without defaults does not promise that there never are any.
    """
    rates = _with_band(scored, "score", bands).groupBy("band").agg(
        F.avg("score").alias("score"), F.sum("label").alias("defaults"), F.count(F.lit(1)).cast("double").alias("loans"))
    overall = scored.agg(F.avg("label")).first()[0]
    rates = rates.withColumn("rate", (F.col("defaults") + F.lit(overall)) / (F.col("loans") + 1))
    return IsotonicRegression(featuresCol="score", labelCol="rate", weightCol="loans", predictionCol="pd").fit(rates)


def calibrated_default_risk(t: LoanTables, cfg: ReportConfig = ReportConfig(),
                            learn_from: dt.date = dt.date(2024, 1, 31), learn_to: dt.date = dt.date(2024, 6, 30),
                            score_on: dt.date = dt.date(2025, 6, 30)) -> DataFrame:
    """Score, calibrated probability ``pd`` and outcome of each performing loan at ``score_on``."""
    model = models.fitted_model(t, cfg)
    past = models.scored(model, models.observations(t, models.month_ends(learn_from, learn_to), cfg), "score").persist()
    relation = fit(past)
    past.unpersist()
    now = models.scored(model, models.observations(t, [score_on], cfg), "score")
    return relation.transform(now).select("loan_id", "score", "pd", "label")


def reliability(risks: DataFrame, bands: int = 10) -> DataFrame:
    """Mean predicted and observed default rate per band of ``pd``, with its loans."""
    return _with_band(risks, "pd", bands).groupBy("band").agg(
        F.count(F.lit(1)).alias("loans"), F.avg("pd").alias("mean_pd"), F.avg("label").alias("default_rate"))
