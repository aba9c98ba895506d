"""Reports over sold order lines: revenue by region and month, and products bought together."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.sources.storage import Materializer


def assignable_orders(orders: DataFrame, customer: DataFrame, nation: DataFrame, region: DataFrame) -> DataFrame:
    """``l_orderkey, region, nation, month`` of orders with a date whose customer's nation is known."""
    places = nation.join(region, F.col("n_regionkey") == F.col("r_regionkey"))
    return (
        orders.filter(F.col("o_orderdate").isNotNull())
        .join(customer, F.col("o_custkey") == F.col("c_custkey"))
        .join(places, F.col("c_nationkey") == F.col("n_nationkey"))
        .select(
            F.col("o_orderkey").alias("l_orderkey"),
            F.col("r_name").alias("region"),
            F.col("n_name").alias("nation"),
            F.trunc("o_orderdate", "month").alias("month"),
        )
    )


def _priced():
    return F.col("l_extendedprice").isNotNull() & F.col("l_discount").isNotNull()


def regional_sales(lines: DataFrame, placed_orders: DataFrame) -> DataFrame:
    """``region, nation, month, orders, lines, revenue`` with subtotals, where the finer columns are null.

    Lines are summed up by order before any join.  An order has one region,
    nation and month, so distinct orders are then counted as rows.
    """
    revenue = F.col("l_extendedprice") * (1 - F.col("l_discount"))
    by_order = lines.filter(_priced()).groupBy("l_orderkey").agg(F.count(F.lit(1)).alias("n"), F.sum(revenue).alias("r"))
    return by_order.join(placed_orders, "l_orderkey").rollup("region", "nation", "month").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("n").alias("lines"), F.sum("r").alias("revenue")
    )


def unassigned_lines(lines: DataFrame, placed_orders: DataFrame) -> DataFrame:
    """The order lines that the sales report sets aside, as they are."""
    lost = lines.filter(_priced()).join(placed_orders, "l_orderkey", "left_anti")
    return lines.filter(~_priced()).unionByName(lost)


def _longer(sets: DataFrame) -> DataFrame:
    """``sets`` of products (``items``) of baskets, each with one more of the products that follow in its basket (``rest``)."""
    added = sets.select("items", "rest", "times", F.posexplode("rest").alias("i", "item"))
    return added.select(
        F.concat("items", F.array("item")).alias("items"),
        F.slice("rest", F.col("i") + 2, F.size("rest")).alias("rest"),
        "times",
    )


def frequent_sets(baskets: DataFrame, least: int) -> DataFrame:
    """``items, baskets`` of every set of products that at least ``least`` of ``baskets`` (``basket, items``) contain.

    Sets grow by one product at a time, in sorted order, and only from
    frequent ones.  Each step counts the sets of all baskets where they lie;
    only counts are shuffled.
    """
    tables = Materializer(baskets.sparkSession, "frequent-sets")
    counted = lambda sets: sets.groupBy("items").agg(F.sum("times").alias("baskets")).filter(F.col("baskets") >= least)
    bought = baskets.select("basket", F.explode("items").alias("item"))
    single = tables(counted(bought.select(F.array("item").alias("items"), F.lit(1).alias("times"))))
    # Equal baskets are counted together, without their rare products.
    common = bought.join(single.select(F.col("items")[0].alias("item")), "item")
    left = common.groupBy("basket").agg(F.array_sort(F.collect_list("item")).alias("rest"))
    merged = left.filter(F.size("rest") > 1).groupBy("rest").agg(F.count(F.lit(1)).alias("times"))
    sets = _longer(tables(merged).select(F.array().cast("array<string>").alias("items"), "rest", "times"))
    found, latest = single, single
    while not latest.isEmpty():
        sets = _longer(sets.join(latest.select("items"), "items", "left_semi"))
        latest = tables(counted(sets))
        found = found.union(latest)
    return found


def association_rules(lines: DataFrame, parts: DataFrame, min_share: float = 0.001) -> DataFrame:
    """``antecedent, consequent, baskets, confidence, lift`` of products in at least ``min_share`` of the baskets together.

    A basket is the set of product names of an order.  Every frequent set of
    two or more products gives one rule for each of them as the consequent.
    """
    named = parts.filter(F.col("p_name").isNotNull())
    sold = lines.join(named, F.col("l_partkey") == F.col("p_partkey"))
    baskets = sold.groupBy("l_orderkey").agg(F.collect_set("p_name").alias("items")).withColumnRenamed("l_orderkey", "basket")
    baskets = Materializer(lines.sparkSession, "baskets")(baskets)
    total = baskets.count()
    sets = frequent_sets(baskets, max(1, math.ceil(min_share * total)))
    rules = sets.filter(F.size("items") > 1).select("items", "baskets", F.explode("items").alias("consequent"))
    rules = rules.withColumn("antecedent", F.array_remove("items", F.col("consequent")))
    given = sets.select(F.col("items").alias("antecedent"), F.col("baskets").alias("given"))
    alone = sets.filter(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("baskets").alias("alone"))
    confidence = F.col("baskets") / F.col("given")
    return rules.join(given, "antecedent").join(alone, "consequent").select(
        "antecedent", "consequent", "baskets", confidence.alias("confidence"), (confidence / (F.col("alone") / total)).alias("lift")
    )
