"""Predict item return probabilities, since actual return rates settle only weeks after the sale."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, log, pmod, xxhash64

from ordermill.kpis.sales import returned
from ordermill.operators.keys import max_in_latest_version, build_lookup_table
from ordermill.storage.scratch import ScratchSpace

_FEATURE_COLUMNS = ["category_effect", "customer_effect", "log_price", "no_price"]
_FOLDS = 5
# Prior strength: the item count at which an observed rate and the shop-wide rate weigh equally.
_SMOOTHING = 20


def predict_returns(
    training: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Add a return ``probability`` to ``items``, using a model fitted on ``training``.

    The model is a logistic regression on price and on the category and customer return rates. A
    scored item's own status is never used, and unknown products and customers count as average.
    """
    scratch = ScratchSpace(items.sparkSession)
    catalogue = scratch.keep(
        products.groupBy(col("id").alias("product_id")).agg(
            *(
                max_in_latest_version(name).alias(name)
                for name in ("category", "retail_price")
            )
        )
    )
    examples = scratch.keep(
        training.join(catalogue, "product_id", "left").select(
            "user_id",
            "category",
            "sale_price",
            "retail_price",
            pmod(xxhash64("order_id"), _FOLDS).alias("fold"),
            returned().cast("int").alias("label"),
        )
    )
    item_count, return_count = examples.agg(
        F.count("*"), count_if(col("label") == 1)
    ).first()
    base_rate = (return_count + 1) / (item_count + 2)
    if return_count in (0, item_count):
        return items.withColumn("probability", lit(base_rate))

    def target_encode(returns: Column, count: Column) -> Column:
        return log(
            (returns + _SMOOTHING * base_rate) / (count + _SMOOTHING) / base_rate
        )

    encoding = target_encode(F.sum("label"), F.count("*"))
    category_effects = build_lookup_table(
        examples, ["category"], encoding.alias("category_effect")
    )
    customer_effects = build_lookup_table(
        examples, ["user_id"], encoding.alias("customer_effect")
    )
    # Train on out-of-fold customer rates, excluding the item's own order to avoid target leakage.
    fold_counts = examples.groupBy("user_id", "fold").agg(
        F.sum("label").alias("returns"), F.count("*").alias("count")
    )
    oof_counts = (
        F.sum(n).over(Window.partitionBy("user_id")) - col(n)
        for n in ("returns", "count")
    )
    oof_effects = fold_counts.select(
        "user_id", "fold", target_encode(*oof_counts).alias("customer_effect")
    )

    train_df = _with_features(
        examples.join(oof_effects, ["user_id", "fold"], "left"), category_effects
    )
    stages = [
        VectorAssembler(inputCols=_FEATURE_COLUMNS, outputCol="features"),
        LogisticRegression(regParam=1e-4, tol=1e-5),
    ]
    model = Pipeline(stages=stages).fit(
        scratch.keep(train_df.select(*_FEATURE_COLUMNS, "label"))
    )
    scoring_df = items.join(catalogue, "product_id", "left").join(
        customer_effects, "user_id", "left"
    )
    return model.transform(_with_features(scoring_df, category_effects)).select(
        *items.columns, vector_to_array(col("probability"))[1].alias("probability")
    )


def _with_features(items: DataFrame, category_effects: DataFrame) -> DataFrame:
    log_price = coalesce(log(F.abs("sale_price")), log("retail_price"))
    return (
        items.join(category_effects, "category", "left")
        .withColumns(
            {"log_price": log_price, "no_price": log_price.isNull().cast("double")}
        )
        .fillna(0.0, _FEATURE_COLUMNS)
    )
