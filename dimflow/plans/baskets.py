"""Products that customers order together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.operators.joins import skew_safe_join
from dimflow.sources.tables import ORDER_LINES, read_source


def product_pairs(lines: DataFrame) -> DataFrame:
    """For each two products that share an order: in how many orders, and how much more often than by chance.

    Repeated and revised lines of an order count once.  ``lift`` is 1 where two products meet as often as
    they would by chance.  Lines without an order or product take no part.  An order of very many products is
    spread over several tasks, and pairs are counted in each task before they are shuffled.
    """
    contents = lines.select("SalesOrderID", "ProductID").where("SalesOrderID IS NOT NULL AND ProductID IS NOT NULL").distinct()
    first = contents.toDF("SalesOrderID", "product_a")
    second = contents.toDF("other_order", "product_b")
    together = skew_safe_join(first, second, "SalesOrderID", "other_order").where("product_a < product_b")
    pairs = together.groupBy("product_a", "product_b").agg(F.count("*").alias("pair_orders"))
    popularity = contents.groupBy("ProductID").agg(F.count("*").alias("orders"))
    counted = pairs.join(popularity.toDF("product_a", "a_orders"), "product_a").join(popularity.toDF("product_b", "b_orders"), "product_b")
    orders = lines.agg(F.countDistinct("SalesOrderID")).first()[0]
    lift = F.col("pair_orders") * F.lit(float(orders)) / (F.col("a_orders").cast("double") * F.col("b_orders"))
    return counted.select("product_a", "product_b", "pair_orders", "a_orders", "b_orders", lift.alias("lift"))


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """:func:`product_pairs` over all order lines."""
    return product_pairs(read_source(spark, source_dir, ORDER_LINES))


PRODUCT_PAIRS_SQL = """
WITH contents AS (SELECT DISTINCT SalesOrderID, ProductID FROM order_lines),
popularity AS (SELECT ProductID, count(*) AS orders FROM contents GROUP BY ProductID)
SELECT a.ProductID AS product_a, b.ProductID AS product_b, count(*) AS pair_orders,
       any_value(pa.orders) AS a_orders, any_value(pb.orders) AS b_orders,
       count(*) * (SELECT count(DISTINCT SalesOrderID) FROM order_lines)::DOUBLE
           / (any_value(pa.orders)::DOUBLE * any_value(pb.orders)) AS lift
FROM contents a JOIN contents b ON a.SalesOrderID = b.SalesOrderID AND a.ProductID < b.ProductID
JOIN popularity pa ON pa.ProductID = a.ProductID JOIN popularity pb ON pb.ProductID = b.ProductID
GROUP BY a.ProductID, b.ProductID
"""
