"""A model of which sales get returned, trained and applied with Spark MLlib.

Features come from the sales pairs and the customer dimension: the USD
amount (log-scaled), quantity, price tier, currency, product category, order
month and weekday, and whether the customer is premium.  A class-weighted
logistic regression is fitted on the kept sales (training runs as distributed
aggregations over the cached feature rows) and then scores every sales row
with its probability of being returned.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CATEGORICAL = ("price_tier", "currency", "category", "premium", "month", "weekday")
NUMERIC = ("log_amount_usd", "quantity_filled")


def return_features(sales_pairs: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """One feature row per sales row, keyed by (line_no, product row) with the label ``returned``."""
    premium = dim_customers.groupBy(F.col("customer_id").alias("_c")).agg(F.max("is_premium").alias("_premium"))
    df = sales_pairs.join(premium, sales_pairs["customer_id"] == premium["_c"], "left")
    return df.select(
        "line_no",
        "order_id",
        "customer_id",
        "is_returned",
        F.col("is_returned").cast("double").alias("returned"),
        F.log1p(F.coalesce(F.col("amount_usd"), F.lit(0.0))).alias("log_amount_usd"),
        F.coalesce(F.col("quantity"), F.lit(1)).cast("double").alias("quantity_filled"),
        F.coalesce("price_tier", F.lit("unknown")).alias("price_tier"),
        F.coalesce("currency", F.lit("unknown")).alias("currency"),
        F.coalesce("category", F.lit("unknown")).alias("category"),
        F.coalesce(F.col("_premium").cast("string"), F.lit("unknown")).alias("premium"),
        F.month("order_date").cast("string").alias("month"),
        F.dayofweek("order_date").cast("string").alias("weekday"),
    )


def with_class_weight(features: DataFrame) -> DataFrame:
    """Weight rows so that returned and kept sales count equally in the loss.

    The returned share is one number computed by a global aggregate.
    """
    p = features.groupBy().agg(F.avg("returned").alias("p")).first()["p"] or 0.0
    if p <= 0.0 or p >= 1.0:
        return features.withColumn("weight", F.lit(1.0))
    return features.withColumn("weight", F.when(F.col("returned") > 0, 0.5 / p).otherwise(0.5 / (1 - p)))


def return_pipeline(reg_param: float = 0.01) -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL], outputCols=[f"{c}_vec" for c in CATEGORICAL],
                            handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[*NUMERIC, *[f"{c}_vec" for c in CATEGORICAL]], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="returned", weightCol="weight",
                            regParam=reg_param, maxIter=50)
    return Pipeline(stages=[*indexers, encoder, assembler, lr])


def fit_return_model(features: DataFrame, reg_param: float = 0.01) -> PipelineModel:
    train = with_class_weight(features).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return return_pipeline(reg_param).fit(train)
    finally:
        train.unpersist()


def score_returns(model: PipelineModel, features: DataFrame) -> DataFrame:
    """(line_no, order_id, customer_id, is_returned, return_probability) for every feature row."""
    scored = model.transform(features)
    return scored.select(
        "line_no", "order_id", "customer_id", "is_returned",
        vector_to_array("probability")[1].alias("return_probability"),
    )


def held_out_auc(features: DataFrame, seed: int = 7, test_share: float = 0.3) -> float:
    """Area under the ROC curve on a random held-out share of the rows, for model checks."""
    train, test = features.randomSplit([1 - test_share, test_share], seed=seed)
    model = fit_return_model(train)
    scored = model.transform(test)
    return BinaryClassificationEvaluator(labelCol="returned", rawPredictionCol="rawPrediction").evaluate(scored)
