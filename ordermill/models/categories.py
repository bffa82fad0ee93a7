"""Predict categories for uncategorized products, whose revenue the category table excludes."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    coalesce,
    col,
    concat,
    floor,
    lit,
    log2,
    lower,
    regexp_extract_all,
)

# Terms are hashed to this many features, so the model takes 128 KB per category at any data size.
_NUM_FEATURES = 1 << 14


def predict_categories(training: DataFrame, products: DataFrame) -> DataFrame:
    """Add a ``predicted_category`` to ``products`` using naive Bayes on product attributes.

    The prediction is one of the categories in ``training``, and is null only if there are none.
    """
    training = training.where(col("category").isNotNull()).withColumn(
        "terms", _extract_terms()
    )
    if training.isEmpty():
        return products.withColumn("predicted_category", lit(None).cast("string"))
    indexer = StringIndexer(inputCol="category", outputCol="label").fit(training)
    stages = [
        HashingTF(
            inputCol="terms",
            outputCol="features",
            numFeatures=_NUM_FEATURES,
            binary=True,
        ),
        NaiveBayes(smoothing=0.01),
        IndexToString(
            inputCol="prediction", outputCol="predicted_category", labels=indexer.labels
        ),
    ]
    model = Pipeline(stages=stages).fit(indexer.transform(training))
    predictions = model.transform(products.withColumn("terms", _extract_terms()))
    return predictions.select(*products.columns, "predicted_category")


def _extract_terms() -> Column:
    """Extract the name tokens, plus tags for the brand, department and price band.

    Brand tokens are removed from the name. Names tend to repeat the brand, which would otherwise
    outweigh the tokens that describe the product type.
    """
    name, brand = (lower(coalesce(column, lit(""))) for column in ("name", "brand"))
    tokens = [
        regexp_extract_all(text, lit(r"[\p{L}\p{M}\p{N}]+"), 0)
        for text in (name, brand)
    ]
    price_band = floor(log2(coalesce("retail_price", col("cost") * 2)))
    tags = {"brand": col("brand"), "department": col("department"), "price": price_band}
    tag_terms = array(*(concat(lit(f"{tag}="), value) for tag, value in tags.items()))
    return concat(array_except(*tokens), array_compact(tag_terms))
