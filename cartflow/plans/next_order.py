"""Which customers will order again soon: a model learned from the customer features of past month ends.

The features of each month end hold only what was known then, and the orders of
the following days say who came back.  A logistic regression is fitted on the
latest month ends whose outcome is known, and is stored as a table of weights.
Scoring is a weighted sum of columns, so it needs that table and no training.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartflow.plans.history import features_by_month
from cartflow.sinks.tables import TableStore

MODEL_TABLE = "next_order_model"
INTERCEPT = "intercept"


def _inputs() -> dict[str, Column]:
    """What the model sees of a customer; a customer without web lines has no sessions."""
    log = lambda name: F.log1p(F.greatest(F.coalesce(F.col(name).cast("double"), F.lit(0.0)), F.lit(0.0)))
    return {
        "orders": log("total_orders"),
        "spend": log("total_spend_usd"),
        "days_since_last_order": log("days_since_last_order"),
        "return_rate": F.coalesce("return_rate", F.lit(0.0)),
        "sessions": log("sessions_count"),
        "cart_abandon_rate": F.coalesce("cart_abandon_rate", F.lit(0.0)),
    }


def month_ends(last: dt.date, horizon: int, count: int) -> list[dt.date]:
    """The latest ``count`` month ends, oldest first, that lie ``horizon`` days or more before ``last``."""
    ends, day = [], last - dt.timedelta(days=horizon - 1)
    while len(ends) < count:
        day = day.replace(day=1) - dt.timedelta(days=1)
        ends.append(day)
    return ends[::-1]


def with_outcome(features: DataFrame, fact: DataFrame, dates: list[dt.date], horizon: int) -> DataFrame:
    """Add ``ordered_again``: whether the customer has a sale 1 to ``horizon`` days after the row's ``as_of``.

    The sales are read once and reduced to one row for each customer, whatever the number of dates.
    """
    after = lambda day: F.bool_or(F.date_diff("order_date", F.lit(day)).between(1, horizon))
    followed = F.array_compact(F.array(*[F.when(after(day), F.lit(day)) for day in dates]))
    outcomes = fact.groupBy("customer_id").agg(followed.alias("_followed"))
    known = features.join(outcomes, "customer_id", "left")
    again = F.coalesce(F.array_contains("_followed", F.col("as_of")), F.lit(False))
    return known.withColumn("ordered_again", again).drop("_followed")


def fit_weights(examples: DataFrame, reg_param: float = 0.001) -> DataFrame:
    """(input, weight) of a logistic regression on rows with features and ``ordered_again``.

    Unless both outcomes occur there is nothing to learn: all weights are 0, and all scores 0.5.
    """
    inputs = _inputs()
    rows = examples.select(F.col("ordered_again").cast("double").alias("label"), *[c.alias(n) for n, c in inputs.items()])
    weights = dict.fromkeys([*inputs, INTERCEPT], 0.0)
    # Written once, since the fit reads them in each of its steps.
    rows = rows.checkpoint()
    if rows.select("label").distinct().count() == 2:
        vectors = VectorAssembler(inputCols=list(inputs), outputCol="features").transform(rows)
        model = LogisticRegression(regParam=reg_param, maxIter=50).fit(vectors)
        weights = dict(zip(inputs, model.coefficients.tolist())) | {INTERCEPT: model.intercept}
    return examples.sparkSession.createDataFrame(list(weights.items()), "input string, weight double")


def score_customers(features: DataFrame, weights: DataFrame) -> DataFrame:
    """Add ``score``, the probability of another order, to rows with the customer features."""
    weight = {row["input"]: row["weight"] for row in weights.collect()}  # one row for each input
    total = F.lit(weight[INTERCEPT])
    for name, column in _inputs().items():
        total = total + column * weight[name]
    return features.withColumn("score", 1 / (1 + F.exp(-total)))


def next_orders(fact: DataFrame, returns: DataFrame, kept_web: DataFrame, store: TableStore, as_of: dt.date,
                horizon: int = 90, training_months: int = 6) -> DataFrame:
    """Train on outcomes known at ``as_of``, store the model, and score every customer with a sale by then.

    Returns (customer_id, ordered_again, score).  ``as_of`` is the last day of a
    month.  ``ordered_again`` tells what happened in the ``horizon`` days after
    it; nothing dated after ``as_of`` has a part in any score.
    """
    if as_of.day != calendar.monthrange(as_of.year, as_of.month)[1]:
        raise ValueError(f"{as_of} is not the last day of a month")
    past = month_ends(as_of, horizon, training_months)
    features = features_by_month(fact, returns, kept_web, months=[day.replace(day=1) for day in [*past, as_of]])
    rows = with_outcome(features, fact, [*past, as_of], horizon).checkpoint()
    weights = store.write(MODEL_TABLE, fit_weights(rows.where(F.col("as_of") < F.lit(as_of))))
    return score_customers(rows.where(F.col("as_of") == F.lit(as_of)), weights).select("customer_id", "ordered_again", "score")
