"""Sales jobs: each reads order tables under ``base_dir`` and returns its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators import recommendations, sales
from millrace.sources.tables import read_table


def _placed_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales.assignable_orders(*[read_table(spark, base_dir, t) for t in ("orders", "customer", "nation", "region")])


def regional_sales_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders, lines and revenue by region, nation and month, with subtotals."""
    return sales.regional_sales(read_table(spark, base_dir, "lineitem"), _placed_orders(spark, base_dir))


def sales_line_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order lines without a price, discount, dated order, customer or nation."""
    return sales.unassigned_lines(read_table(spark, base_dir, "lineitem"), _placed_orders(spark, base_dir))


def product_association_rules(spark: SparkSession, base_dir: str, min_share: float = 0.001) -> DataFrame:
    """Products that are bought together, with confidence and lift."""
    return sales.association_rules(read_table(spark, base_dir, "lineitem"), read_table(spark, base_dir, "part"), min_share)


def product_recommendations(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` best products, by name, that each customer has not bought."""
    orders, lines, parts, customers = (read_table(spark, base_dir, t) for t in ("orders", "lineitem", "part", "customer"))
    sold = lines.join(orders, F.col("l_orderkey") == F.col("o_orderkey")).join(parts, F.col("l_partkey") == F.col("p_partkey"))
    bought = sold.select(F.col("o_custkey").alias("customer"), F.col("p_name").alias("product"))
    return recommendations.recommend_products(bought, customers.select(F.col("c_custkey").alias("customer")), k)
