"""What products will sell next month, and which of them the stock won't cover.

Most products sell a few units a month, so last month alone says little about the
next one. The forecast is made of two parts that have more rows behind them: the
units that the whole shop will sell, which follow the season, and each
product's share of the shop's sales, which changes slowly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions import measures as m

#: Months of sales that are learned from, and months after which a month counts half as much.
HISTORY, HALF_LIFE = 24, 12


def monthly_units(tx: DataFrame, products: DataFrame, month: str, history: int = HISTORY) -> DataFrame:
    """Units of each known product in each of the ``history`` months before ``month`` (``yyyy-MM-01``).

    ``age`` is 1 for the month right before. Orders are added up per product
    before they meet the products, so a best-seller is one row per month there.
    The last filter holds for all rows; with it, every use of the result has the same plan and Spark computes it once.
    """
    start = F.lit(month).cast("timestamp")
    sold = m.completed(tx).filter((F.col("ts") >= F.add_months(F.lit(month).cast("date"), -history).cast("timestamp")) & (F.col("ts") < start)
                                  & F.col("product_id").isNotNull() & F.col("quantity").isNotNull())
    age = F.months_between(start, F.date_trunc("month", "ts")).cast("int")
    return (sold.groupBy("product_id", age.alias("age")).agg(F.sum("quantity").alias("units"))
            .join(products.select("product_id").distinct(), "product_id").filter("age is not null"))


def weight() -> Column:
    """How much a month of this ``age`` says about a product's share."""
    return F.pow(F.lit(0.5), F.col("age") / HALF_LIFE)


def shop_outlook(totals: DataFrame) -> DataFrame:
    """One row: ``shop_units`` expected in the coming month, from the units (``total``) of earlier months by ``age``,
    and ``weights``, the sum of these months' weights.

    The forecast is the same month of last year, grown as the last three months did
    against theirs, as far as these are known. Where none is, it is the mean of the last three months.
    """
    months = totals.agg(F.sum(weight()).alias("weights"), *[F.sum(F.when(F.col("age") == age, F.col("total"))).alias(f"m{age}") for age in (1, 2, 3, 12, 13, 14, 15)])
    last = [(F.coalesce(f"m{age}", F.lit(0)), F.col(f"m{age + 12}")) for age in (1, 2, 3)]
    now = sum(F.when(before.isNotNull(), recent).otherwise(0) for recent, before in last)
    then = sum(F.coalesce(before, F.lit(0)) for _, before in last)
    grown = F.when(then > 0, F.col("m12") * now / then)
    return months.select("weights", F.coalesce(grown, sum(recent for recent, _ in last) / 3).alias("shop_units"))


def plan_restocking(tx: DataFrame, products: DataFrame, month: str = "2024-12-01") -> DataFrame:
    """Every product with the units it will probably sell in ``month`` and how many of these its stock lacks.

    Only completed sales before the month count. A product that sold nothing
    so far is expected to sell nothing; one of unknown stock has no shortfall.
    """
    units = monthly_units(tx, products, month)
    totals = units.groupBy("age").agg(F.sum("units").alias("total")).filter("total > 0")
    # One row per month of the history, at most HISTORY in all.
    shares = (units.join(F.broadcast(totals), "age").groupBy("product_id")
              .agg(F.sum(weight() * F.col("units") / F.col("total")).alias("weighted_share")))
    expected = F.coalesce(F.col("weighted_share") / F.col("weights") * F.col("shop_units"), F.lit(0.0))
    return (products.select("product_id", "warehouse_id", "stock_qty").join(shares, "product_id", "left").crossJoin(F.broadcast(shop_outlook(totals)))
            .withColumn("expected_units", F.greatest(expected, F.lit(0.0)))
            .select("product_id", "warehouse_id", "stock_qty", "expected_units",
                    F.when(F.col("stock_qty").isNotNull(), F.greatest(F.col("expected_units") - F.col("stock_qty"), F.lit(0.0))).alias("shortfall")))
