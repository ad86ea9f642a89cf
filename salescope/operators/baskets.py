"""Products that customers buy in the same order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.session import work_dir


def products_bought_together(lines: DataFrame) -> DataFrame:
    """Every pair of products that an order holds together, with how often and how much oftener than by chance.

    ``product_a`` comes before ``product_b``.  Names can be long, so products are numbered once
    and pairs are matched and counted by number; an order's copies of a product count once.
    """
    work_dir(lines.sparkSession)
    items = lines.where("order_id is not null and product_name is not null").select("order_id", "product_name").distinct()
    products = items.groupBy("product_name").agg(F.count("*").alias("orders"))
    products = products.withColumn("product", F.monotonically_increasing_id()).checkpoint()
    baskets = items.join(products, "product_name").select("order_id", "product").checkpoint()
    total = baskets.agg(F.count_distinct("order_id")).scalar()
    x, y = baskets.withColumnRenamed("product", "x"), baskets.withColumnRenamed("product", "y")
    pairs = x.join(y, "order_id").where("x < y").groupBy("x", "y").agg(F.count("*").alias("orders"))
    for side in ("x", "y"):
        mine = F.struct(F.col("product_name").alias("name"), F.col("orders").alias("orders"))
        pairs = pairs.join(products.select(F.col("product").alias(side), mine.alias(f"{side}_product")), side)
    # Structs compare by name first.
    a, b = F.least("x_product", "y_product"), F.greatest("x_product", "y_product")
    return pairs.select(a.alias("a"), b.alias("b"), "orders").select(
        F.col("a.name").alias("product_a"),
        F.col("b.name").alias("product_b"),
        "orders",
        F.col("a.orders").alias("orders_a"),
        F.col("b.orders").alias("orders_b"),
        (F.col("orders").cast("double") * total / (F.col("a.orders").cast("double") * F.col("b.orders"))).alias("lift"),
    )
