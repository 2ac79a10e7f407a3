"""A churn model: who buys nothing in the next 90 days.

Features describe a customer's purchase history up to a reference time:
recency, frequency, monetary, tenure, average order value, recent activity
and basket size. Training uses strict clean lines before a cutoff (the
snapshot minus 90 days) and labels each customer 1 when they have no clean
line in the 90 days after it. The model is a Spark ML pipeline (standardised
log features, logistic regression) trained on the executors; scoring reuses
the same features computed at the snapshot.

``churn_model_backtest`` holds out customers whose id is divisible by 5,
trains on the rest, saves the model under the shared checkpoint folder and
reports the held-out area under the ROC curve. ``churn_risk_scores`` trains
on every customer and scores all current customers.
"""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.columns import plus_days, whole_days
from tillroll.operators import cleaning
from tillroll.session import materialize, scratch_path
from tillroll.sources.tables import read_invoice_lines

log = logging.getLogger(__name__)

HORIZON_DAYS = 90
FEATURES = [
    "f_recency", "f_frequency", "f_monetary", "f_tenure", "f_aov", "f_recent_orders", "f_recent_sales",
    "f_lines_per_order", "f_active_months",
]


def _log1p(c: Column) -> Column:
    return F.log1p(F.greatest(c.cast("double"), F.lit(0.0)))


def features_at(lines: DataFrame, ref: Column) -> DataFrame:
    """Per customer, features of the lines strictly before ``ref`` (a scalar timestamp).

    Lines are reduced per (customer, invoice) first, so a customer holding a
    large share of all lines reaches the per-customer step as one row per
    invoice. The reference time enters the plan once, as a column.
    """
    before = lines.withColumn("_ref", ref).where(F.col("invoice_ts") < F.col("_ref"))
    per_invoice = before.groupBy("customer_id", "invoice_no").agg(
        F.max("invoice_ts").alias("ts"), F.sum("sales").alias("sales"), F.count(F.lit(1)).alias("lines"),
        F.max("_ref").alias("_ref"),
    )
    recent = F.col("ts") >= F.col("_ref") - F.make_dt_interval(F.lit(HORIZON_DAYS))
    cust = per_invoice.groupBy("customer_id").agg(
        F.max("_ref").alias("_ref"),
        F.max("ts").alias("last_ts"),
        F.min("ts").alias("first_ts"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("sales").alias("monetary"),
        F.sum("lines").alias("lines"),
        F.count_if(recent).alias("recent_orders"),
        F.coalesce(F.sum(F.when(recent, F.col("sales"))), F.lit(0.0)).alias("recent_sales"),
        F.count_distinct(F.date_trunc("month", "ts")).alias("active_months"),
    )
    recency = whole_days(F.col("_ref"), F.col("last_ts"))
    return cust.select(
        "customer_id",
        recency.alias("recency"),
        _log1p(recency).alias("f_recency"),
        _log1p(F.col("frequency")).alias("f_frequency"),
        _log1p(F.col("monetary")).alias("f_monetary"),
        _log1p(whole_days(F.col("_ref"), F.col("first_ts"))).alias("f_tenure"),
        _log1p(F.col("monetary") / F.col("frequency")).alias("f_aov"),
        _log1p(F.col("recent_orders")).alias("f_recent_orders"),
        _log1p(F.col("recent_sales")).alias("f_recent_sales"),
        _log1p(F.col("lines") / F.col("frequency")).alias("f_lines_per_order"),
        _log1p(F.col("active_months")).alias("f_active_months"),
    )


def _cutoff(lines: DataFrame) -> Column:
    """Snapshot (latest clean line + 24 hours) minus the 90-day horizon, as a scalar."""
    return lines.agg(
        (plus_days(F.max("invoice_ts"), 1) - F.make_dt_interval(F.lit(HORIZON_DAYS))).alias("c")
    ).scalar()


def training_set(lines: DataFrame) -> DataFrame:
    """Features at the cutoff and the label (no clean line in [cutoff, snapshot)) per customer."""
    with_cut = lines.withColumn("_cut", _cutoff(lines))
    feats = features_at(with_cut, F.col("_cut"))
    after = with_cut.where(F.col("invoice_ts") >= F.col("_cut")).select("customer_id").distinct().withColumn(
        "_bought", F.lit(1)
    )
    return feats.join(after, "customer_id", "left").withColumn(
        "label", F.when(F.col("_bought").isNull(), 1.0).otherwise(0.0)
    ).drop("_bought")


def pipeline() -> Pipeline:
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="raw_features", handleInvalid="keep")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=[assembler, scaler, lr])


def _probability() -> Column:
    """P(label = 1) from Spark ML's probability vector."""
    return vector_to_array(F.col("probability"))[1]


def _strict_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_strict(read_invoice_lines(spark, tables_dir))


def churn_model_backtest(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Train on customers with id % 5 != 0, evaluate on the rest; one row of results.

    The trained model is saved to ``model_path`` (default: a fresh folder
    under the shared checkpoint folder) for later scoring.
    """
    lines = _strict_lines(spark, tables_dir)
    data = materialize(training_set(lines))
    is_test = (F.col("customer_id") % 5) == 0
    train, test = data.where(~is_test), data.where(is_test)
    model = pipeline().fit(train)
    model_path = model_path or scratch_path(spark, "churn-model")
    model.write().overwrite().save(model_path)
    log.info("churn model saved to %s", model_path)
    scored = model.transform(test)
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label", metricName="areaUnderROC", numBins=0)
    auc = evaluator.evaluate(scored) if test.select("label").distinct().count() == 2 else None
    cutoff = _cutoff(lines)
    summary = data.agg(
        F.count_if(~is_test).alias("train_customers"),
        F.count_if(is_test).alias("test_customers"),
        F.avg(F.when(is_test, F.col("label"))).alias("test_positive_share"),
    )
    return summary.select(
        cutoff.alias("cutoff"), "train_customers", "test_customers", "test_positive_share",
        F.lit(auc).cast("double").alias("test_auc"),
    )


def churn_risk_scores(spark: SparkSession, tables_dir: str, model: PipelineModel | None = None) -> DataFrame:
    """Probability of no purchase in the next 90 days for every customer of the strict lines."""
    lines = _strict_lines(spark, tables_dir)
    if model is None:
        model = pipeline().fit(materialize(training_set(lines)))
    snapshot = plus_days(lines.agg(F.max("invoice_ts")).scalar(), 1)
    current = features_at(lines, snapshot)
    return model.transform(current).select(
        "customer_id", "recency", _probability().alias("churn_probability")
    )
