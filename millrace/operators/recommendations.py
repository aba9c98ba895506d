"""Products to offer to each customer, learned from what all customers bought."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.operators.records import global_positions
from millrace.sources.storage import Materializer

#: How much more a repeated purchase counts than a single one.
ALPHA = 0.2
#: Strong, so that customers without a taste of their own are offered what is popular.
REGULARISATION = 1.0


def _numbered(values: DataFrame, number: str) -> DataFrame:
    """The single column of ``values`` once each, with a dense integer that stands for it in the model."""
    column = values.columns[0]
    return global_positions(values.distinct(), [F.col(column)]).select(column, F.col("position").cast("int").alias(number))


def recommend_products(bought: DataFrame, customers: DataFrame, k: int = 10, rank: int = 8, seed: int = 42) -> DataFrame:
    """``customer, place, product, score``: the ``k`` best products that each of ``customers`` has not bought.

    ``bought`` has a row ``customer, product`` for each purchase; rows with a
    null don't count.  Matrix factorisation over how often each customer
    bought each product gives the scores.  Customers without purchases get
    the products with the most buyers, with a null score.
    """
    tables = Materializer(bought.sparkSession, "recommendations")
    times = tables(bought.dropna(subset=["customer", "product"]).groupBy("customer", "product").agg(F.count(F.lit(1)).alias("n")))
    buyers = tables(_numbered(times.select("customer"), "user"))
    products = tables(_numbered(times.select("product"), "item"))
    counts = tables(times.join(buyers, "customer").join(products, "product").select("user", "item", "n"))
    popular = counts.groupBy("item").count().orderBy(F.desc("count"), "item").limit(k).join(products, "item")
    best = [r["product"] for r in popular.orderBy(F.desc("count"), "item").collect()]
    shown = customers.select("customer").distinct()
    if not best:
        return bought.limit(0).select("customer", F.lit(0).alias("place"), "product", F.lit(0.0).alias("score"))

    model = ALS(userCol="user", itemCol="item", ratingCol="n", implicitPrefs=True, rank=rank, alpha=ALPHA, regParam=REGULARISATION, seed=seed).fit(counts)
    # Of the best k + b products, someone who bought b has at least k left.  Customers are
    # asked for together when their b has the same number of binary digits.
    sizes = counts.groupBy("user").agg(F.length(F.bin(F.count(F.lit(1)))).alias("digits"))
    sizes = tables(sizes.join(buyers, "user").join(shown, "customer", "left_semi").select("user", "digits"))
    groups = [r.digits for r in sizes.select("digits").distinct().collect()]
    lists = [model.recommendForUserSubset(sizes.filter(F.col("digits") == d), k + (1 << d) - 1) for d in groups]
    new = reduce(DataFrame.union, lists).select("user", F.inline("recommendations")).join(counts, ["user", "item"], "left_anti")
    place = F.row_number().over(Window.partitionBy("user").orderBy(F.desc("rating"), "item"))
    top = new.withColumn("place", place).filter(F.col("place") <= k).join(buyers, "user").join(products, "item")
    first = shown.join(buyers, "customer", "left_anti").select("customer", F.posexplode(F.array(*map(F.lit, best))).alias("place", "product"))
    return top.select("customer", "place", "product", F.col("rating").cast("double").alias("score")).union(
        first.select("customer", F.col("place") + 1, "product", F.lit(None).cast("double"))
    )
