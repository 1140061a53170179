"""Probability of default: will a performing loan reach 90+ DPD within a year?

Observations are eligible loans at month ends whose covering state is not
yet 90+ overdue.  Features use only rows the warehouse had loaded by the
observation day, so training never sees the future; the label looks at the
following 365 days.  The model is trained on several past month ends and
applied to a later, held-out one.  It is Spark ML's gradient-boosted trees,
which pick up the thresholds in arrears features (a loan at 60 DPD behaves
unlike one at 5) without manual binning; training and scoring are
distributed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.config import ReportConfig, add_months, month_end
from loanbook.functions import rules
from loanbook.operators import temporal
from loanbook.operators.sequence import eligible_loans
from loanbook.sources.tables import LoanTables

FEATURES = ["dpd_now", "principal_dpd_now", "balance_ratio", "interest_ratio", "mob", "term",
            "max_dpd_year", "max_dpd_quarter", "overdue_starts_year", "days_since_overdue", "log_amount",
            "known_state", "product"]


def month_ends(first: dt.date, last: dt.date) -> list[dt.date]:
    out, d = [], first.replace(day=1)
    while month_end(d) <= last:
        out.append(month_end(d))
        d = add_months(d, 1)
    return out


def _at_dates(df: DataFrame, dates: list[dt.date], cond) -> DataFrame:
    """Attach every observation date for which ``cond(date_column)`` holds (map side)."""
    arr = F.filter(F.array(*[F.lit(d) for d in dates]), cond)
    return df.withColumn("obs_date", F.explode(arr))


def observations(t: LoanTables, dates: list[dt.date], cfg: ReportConfig) -> DataFrame:
    """Features and label of each performing eligible loan at each date."""
    states = t.loan_states
    loans = eligible_loans(t.loans, cfg.excluded_products).select(
        "loan_key", "loan_id", "amount", "term_months", "disbursed_on", "product_id")
    first, last = min(dates), max(dates)
    sample = temporal.sample_states(states, "month_end", first, last, payload=["dpd"])
    sample = sample.where(F.col("snapshot_date").isin(dates))
    performing = sample.where(F.col("dpd").isNull() | (F.col("dpd") <= 90)).select(
        "loan_key", F.col("snapshot_date").alias("obs_date"))
    loaded = rules.utc_date("loaded_at")
    # Rows loaded later are left out before the state is picked, not after.
    known_now = temporal.sample_states(
        states, "month_end", first, last, payload=["dpd", "principal_dpd", "principal", "interest"],
        known=F.col("snapshot_date").isin(dates) & (loaded <= F.col("snapshot_date")))
    known_now = known_now.select("loan_key", F.col("snapshot_date").alias("obs_date"),
                                 F.col("dpd").alias("_dpd"), F.col("principal_dpd").alias("_pdpd"),
                                 F.col("principal").alias("_principal"), F.col("interest").alias("_interest"))
    history = _at_dates(states.where(F.col("valid_from").isNotNull()).withColumn("_loaded", loaded), dates,
                        lambda e: (F.col("valid_from") <= e) & (F.col("valid_from") > F.date_sub(e, 365))
                        & (F.col("_loaded") <= e))
    recent = F.col("valid_from") > F.date_sub(F.col("obs_date"), 90)
    history = history.groupBy("loan_key", "obs_date").agg(
        F.max("dpd").alias("_max_dpd"),
        F.max(F.when(recent, F.col("dpd"))).alias("_max_dpd_q"),
        F.max(F.when(F.col("dpd") > 0, F.col("valid_from"))).alias("_last_overdue"),
        F.count_distinct(F.when(F.col("dpd") > 0, F.col("valid_from"))).alias("_overdue_starts"))
    bad = _at_dates(states.where((F.col("dpd") > 90) & F.col("valid_from").isNotNull()), dates,
                    lambda e: (F.col("valid_from") > e) & (F.col("valid_from") <= F.date_add(e, 365)))
    bad = bad.select("loan_key", "obs_date").distinct().withColumn("label", F.lit(1))
    obs = (performing.join(loans, "loan_key")
           .join(known_now, ["loan_key", "obs_date"], "left")
           .join(history, ["loan_key", "obs_date"], "left")
           .join(bad, ["loan_key", "obs_date"], "left"))
    amount = F.col("amount").cast("double")
    return obs.select(
        "loan_key", "loan_id", "obs_date",
        F.coalesce(F.col("_dpd"), F.lit(0)).cast("double").alias("dpd_now"),
        F.coalesce(F.col("_pdpd"), F.lit(0)).cast("double").alias("principal_dpd_now"),
        F.coalesce(rules.double_ratio("_principal", amount), F.lit(0.0)).alias("balance_ratio"),
        F.coalesce(rules.months_on_book("disbursed_on", "obs_date"), F.lit(0)).cast("double").alias("mob"),
        F.coalesce(F.col("term_months"), F.lit(0)).cast("double").alias("term"),
        F.coalesce(F.col("_max_dpd"), F.lit(0)).cast("double").alias("max_dpd_year"),
        F.coalesce(F.col("_max_dpd_q"), F.lit(0)).cast("double").alias("max_dpd_quarter"),
        F.coalesce(F.col("_overdue_starts"), F.lit(0)).cast("double").alias("overdue_starts_year"),
        F.coalesce(F.datediff("obs_date", "_last_overdue"), F.lit(400)).cast("double").alias("days_since_overdue"),
        F.coalesce(rules.double_ratio("_interest", "_principal"), F.lit(0.0)).alias("interest_ratio"),
        F.coalesce(F.col("product_id") - 1200, F.lit(0)).cast("double").alias("product"),
        F.log1p(F.greatest(amount, F.lit(0.0))).alias("log_amount"),
        F.col("_dpd").isNotNull().cast("double").alias("known_state"),
        F.coalesce(F.col("label"), F.lit(0)).cast("int").alias("label"))


def fitted_model(t: LoanTables, cfg: ReportConfig = ReportConfig(), train_from: dt.date = dt.date(2024, 7, 31),
                 train_to: dt.date = dt.date(2024, 12, 31)) -> PipelineModel:
    """The model trained on the month ends ``train_from``..``train_to``."""
    # Training makes several passes over its input; keep the training
    # observations for the fit rather than re-deriving them on every pass.
    train = observations(t, month_ends(train_from, train_to), cfg).persist(StorageLevel.MEMORY_AND_DISK)
    model = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        GBTClassifier(featuresCol="features", labelCol="label", maxIter=20, maxDepth=3, stepSize=0.2,
                      subsamplingRate=0.8, seed=7),
    ]).fit(train)
    train.unpersist()
    return model


def scored(model: PipelineModel, observed: DataFrame, name: str = "pd") -> DataFrame:
    """``loan_id``, the model's probability of default as ``name``, and ``label``."""
    return model.transform(observed).select("loan_id", vector_to_array("probability")[1].alias(name), "label")


def default_probability_model(t: LoanTables, cfg: ReportConfig = ReportConfig(),
                              score_on: dt.date = dt.date(2025, 6, 30)) -> DataFrame:
    """``loan_id, pd, label`` for every observation at ``score_on``, a month end the model has not seen."""
    return scored(fitted_model(t, cfg), observations(t, [score_on], cfg))
