"""Multi-product orders: monthly baskets, products bought together, recommendations.

An order has a bounded number of lines, a customer does not: the
guest-checkout account alone places a tenth of the orders. Products are
therefore paired within orders, never within a customer's whole history.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import duck_sql as q
from shoplens.functions import measures as m


#: Parts into which products with equally many buyers are dealt to be numbered.
PARTS = 64
#: Orders for each task that looks for frequent sets.
ORDERS_PER_TREE = 5_000
#: Products of customers, and pairs of products bought together, that a task holds to recommend from.
BOUGHT_PER_TASK, PAIRS_PER_TASK = 500_000, 10_000_000


def basket_summary(lines: DataFrame) -> DataFrame:
    """Completed orders per month: how many, their lines and their value.

    A line that was delivered twice counts once. An order belongs to the
    month of its earliest line; one without any amount is worth nothing.
    """
    once = (m.completed(lines).groupBy("order_id", "line_no")
            .agg(F.min("ts").alias("ts"), F.max(m.units("total_amount")).alias("_cents")))
    baskets = once.groupBy("order_id").agg(
        F.min("ts").alias("_start"), m.rows().alias("_lines"),
        F.coalesce(F.sum("_cents"), F.lit(0)).alias("_cents"))
    cents, orders = F.sum("_cents"), m.rows()
    return baskets.groupBy(F.date_format("_start", "yyyy-MM").alias("month")).agg(
        orders.alias("orders"), F.sum("_lines").alias("lines"),
        F.count_if(F.col("_lines") > 1).alias("multi_line_orders"),
        m.as_amount(cents).alias("revenue"),
        m.rounded_quotient(F.sum("_lines"), orders).alias("avg_lines"),
        m.rounded_quotient(cents, orders, num_scale=2).alias("avg_basket_value"))


BASKET_SUMMARY_SQL = f"""
WITH once AS (
  SELECT order_id, line_no, min(ts) AS ts, max({q.units('total_amount')}) AS cents
  FROM order_lines WHERE {q.COMPLETED} GROUP BY order_id, line_no),
baskets AS (
  SELECT min(ts) AS start, count(*) AS n, coalesce(sum(cents), 0) AS cents FROM once GROUP BY order_id)
SELECT strftime(start AT TIME ZONE 'UTC', '%Y-%m') AS month, count(*) AS orders, CAST(sum(n) AS BIGINT) AS lines,
       count(*) FILTER (WHERE n > 1) AS multi_line_orders, {q.amount('sum(cents)')} AS revenue,
       {q.quotient('sum(n)', 'count(*)')} AS avg_lines,
       {q.quotient('sum(cents)', 'count(*)', num_scale=2)} AS avg_basket_value
FROM baskets GROUP BY 1
"""


def basket_products(lines: DataFrame) -> DataFrame:
    """Each completed order's different products."""
    return (m.completed(lines).filter(F.col("product_id").isNotNull())
            .select("order_id", "product_id").distinct())


def companions(baskets: DataFrame) -> DataFrame:
    """Orders that hold both products, for every pair of products that share one.

    Each pair is joined and counted once and turned around afterwards.
    """
    pairs = (baskets.join(baskets.withColumnRenamed("product_id", "companion_id"), "order_id")
             .filter("product_id < companion_id")
             .groupBy("product_id", "companion_id").agg(m.rows().alias("orders_together")))
    return pairs.unionByName(pairs.select(
        F.col("companion_id").alias("product_id"), F.col("product_id").alias("companion_id"), "orders_together"))


def bought_together(lines: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` products most often in one order with each product.

    ``confidence`` is the share of the product's orders that hold the
    companion, ``lift`` how many times more often than by chance.
    """
    baskets = basket_products(lines)
    held = baskets.groupBy("product_id").agg(m.rows().alias("_held"))
    best = Window.partitionBy("product_id").orderBy(F.desc("orders_together"), "companion_id")
    top = companions(baskets).withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= n)
    orders = baskets.agg(F.count_distinct("order_id").alias("_orders"))  # one row
    together = F.col("orders_together").cast("double")
    return (top.join(held, "product_id")
            .join(held.select(F.col("product_id").alias("companion_id"), F.col("_held").alias("_other")), "companion_id")
            .crossJoin(F.broadcast(orders))
            .select("product_id", "rank", "companion_id", "orders_together",
                    (together / F.col("_held")).alias("confidence"),
                    (together * F.col("_orders") / (F.col("_held").cast("double") * F.col("_other"))).alias("lift")))


BOUGHT_TOGETHER_SQL = f"""
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_lines WHERE {q.COMPLETED} AND product_id IS NOT NULL),
held AS (SELECT product_id, count(*) AS n FROM b GROUP BY 1),
pairs AS (
  SELECT x.product_id, y.product_id AS companion_id, count(*) AS orders_together
  FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id <> y.product_id GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY orders_together DESC, companion_id) AS rank FROM pairs)
SELECT r.product_id, CAST(rank AS INTEGER) AS rank, companion_id, orders_together,
       orders_together / p.n AS confidence,
       CAST(orders_together AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM b) / (CAST(p.n AS DOUBLE) * c.n) AS lift
FROM ranked r JOIN held p ON r.product_id = p.product_id JOIN held c ON r.companion_id = c.product_id
WHERE rank <= 5
"""


def recommend_products(lines: DataFrame, before: str = "2024-12-01 00:00:00", n: int = 10,
                       damping: float = 0.2) -> DataFrame:
    """``n`` products for each customer that they have not bought before ``before``.

    A product scores by how often it shares an order with the products that
    the customer has, which counts less the more buyers both have
    (``damping``). Where these do not suffice, the best sellers that the
    customer lacks follow, with score 0.
    """
    past = (m.completed(lines).filter(F.col("ts") < F.lit(before).cast("timestamp"))
            .filter("customer_id is not null and product_id is not null"))
    bought = past.select("customer_id", "product_id").distinct()
    numbered = _numbered(bought.groupBy("product_id").agg(m.rows().alias("_buyers")))
    goods = numbered.select("product_id", F.col("_number").cast("int").alias("_number"),
                            F.pow(F.col("_buyers").cast("double"), F.lit(-damping)).alias("_weight"))
    related = _most_related(bought, basket_products(past), goods, n)

    candidates = related.unionByName(_missing_best_sellers(bought, numbered, n).withColumn("score", F.lit(0.0)))
    best = Window.partitionBy("customer_id").orderBy(F.desc("score"), "product_id")
    return (candidates.groupBy("customer_id", "product_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= n)
            .select("customer_id", "rank", "product_id", "score"))


def _most_related(bought: DataFrame, baskets: DataFrame, goods: DataFrame, n: int) -> DataFrame:
    """The best related products that each customer lacks, ``n`` of them or somewhat more, with their scores.

    A customer has far more related products than are wanted. So each task
    takes some customers and some products with all their companions, adds up
    the scores in memory and passes on the best ones only.
    """
    numbers = goods.select("product_id", "_number")
    size = baskets.groupBy("order_id").agg(m.rows().alias("_n")).agg(F.sum(F.col("_n") * F.col("_n")).alias("pairs"), F.sum("_n").alias("bought")).first()
    groups, blocks = (size["bought"] or 0) // BOUGHT_PER_TASK + 8, (size["pairs"] or 0) // PAIRS_PER_TASK + 1

    pairs = companions(baskets.join(numbers, "product_id").select("order_id", F.col("_number").alias("product_id")))
    offered = (pairs.groupBy(F.col("companion_id").alias("_number")).agg(F.collect_list(F.struct("product_id", "orders_together")).alias("_with"))
               .join(goods, "_number")
               .select("product_id", "_number", "_weight", F.col("_with.product_id").alias("_companions"),
                       F.col("_with.orders_together").cast("array<int>").alias("_together"),
                       F.pmod(F.xxhash64("product_id"), F.lit(blocks)).alias("_block"), _each(groups).alias("_group")))
    customers = (bought.join(goods, "product_id").groupBy("customer_id").agg(F.collect_list(F.struct("_number", "_weight")).alias("_has"))
                 .select("customer_id", F.col("_has._number").alias("_numbers"), F.col("_has._weight").alias("_weights"),
                         F.pmod(F.xxhash64("customer_id"), F.lit(groups)).alias("_group"), _each(blocks).alias("_block")))
    return (customers.groupBy("_group", "_block").cogroup(offered.groupBy("_group", "_block"))
            .applyInPandas(lambda people, products: _best_scores(people, products, n), "customer_id string, product_id string, score double"))


def _each(count: int) -> Column:
    """A row for each number from 0 to ``count`` - 1."""
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))


def _best_scores(people: pd.DataFrame, products: pd.DataFrame, n: int) -> pd.DataFrame:
    """The ``n`` of ``products`` with the highest scores for each of ``people``, without those that they have."""
    found: list[tuple[np.ndarray, np.ndarray]] = []
    if len(people) and len(products):
        products = products.sort_values("product_id", ignore_index=True)  # the first of equal ones is the better
        sizes = products["_companions"].map(len).to_numpy()
        companion, place = np.concatenate(products["_companions"].to_numpy()), np.repeat(np.arange(len(products)), sizes)
        strength = np.concatenate(products["_together"].to_numpy()) * np.repeat(products["_weight"].to_numpy(), sizes)
        order = np.argsort(companion, kind="stable")
        companion, place, strength = companion[order], place[order], strength[order]
        at = np.argsort(products["_number"].to_numpy())
        number = products["_number"].to_numpy()[at]
        for numbers, weights in zip(people["_numbers"], people["_weights"]):
            first = np.searchsorted(companion, numbers)
            many = np.searchsorted(companion, numbers, "right") - first
            rows = np.arange(many.sum()) + np.repeat(first - np.cumsum(many) + many, many)
            scores = np.bincount(place[rows], strength[rows] * np.repeat(weights, many), len(products))
            own = np.minimum(np.searchsorted(number, numbers), len(number) - 1)
            scores[at[own[number[own] == numbers]]] = 0
            best = np.flatnonzero(scores)
            if len(best) > n:
                best = best[scores[best] >= np.partition(scores[best], -n)[-n]]
            best = best[np.argsort(-scores[best], kind="stable")[:n]]
            found.append((best, scores[best]))
    best, scores = zip(*found) if found else ([np.zeros(0, int)], [np.zeros(0)])
    customer = np.repeat(np.arange(len(best)), [len(one) for one in best])
    # Plain objects, as Spark can't take an empty column of pandas' own text type.
    return pd.DataFrame({"customer_id": pd.Series(people["customer_id"].to_numpy(object)[customer], dtype=object),
                         "product_id": pd.Series(products["product_id"].to_numpy(object)[np.concatenate(best)], dtype=object),
                         "score": np.concatenate(scores)})


def _numbered(buyers: DataFrame) -> DataFrame:
    """``buyers`` with the ``_number`` of each product, from 1 for the one with most buyers.

    Products are numbered within groups of products with as many buyers
    first, and then by the sizes of the groups before.
    """
    # Most products of a long tail share a few numbers of buyers, so a group is a part of these only.
    group = ["_buyers", "_part"]
    parted = buyers.withColumn("_part", F.pmod(F.xxhash64("product_id"), F.lit(PARTS)))
    before = Window.orderBy(F.desc("_buyers"), "_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parted.groupBy(*group).count().select(*group, F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    return parted.join(starts, group).select("product_id", "_buyers", (F.col("_start") + F.row_number().over(
        Window.partitionBy(*group).orderBy("product_id"))).alias("_number"))


def _missing_best_sellers(bought: DataFrame, numbered: DataFrame, n: int) -> DataFrame:
    """The ``n`` products with most buyers that each customer lacks.

    If the i-th of a customer's products has number r, the customer lacks
    r - i better ones; so the k-th product they lack has the number k plus the
    count of their products that lack fewer than k.
    """
    own = Window.partitionBy("customer_id").orderBy("_number")
    lacking = (bought.join(numbered, "product_id")
               .select("customer_id", (F.col("_number") - F.row_number().over(own)).alias("_better")))
    gaps = lacking.groupBy("customer_id").agg(
        F.array(*[F.count_if(F.col("_better") < k) + k for k in range(1, n + 1)]).alias("_gaps"))
    return (gaps.select("customer_id", F.explode("_gaps").alias("_number"))
            .join(numbered, "_number").select("customer_id", "product_id"))


def frequent_baskets(lines: DataFrame, min_orders: int = 5, min_products: int = 3) -> DataFrame:
    """Sets of ``min_products`` or more products that at least ``min_orders`` completed orders hold in full.

    Found with frequent-pattern trees, of which each task grows those of some
    products. The more orders, the more tasks share them, so that the trees of
    one stay small. Sets and orders may have any size.
    """
    held = basket_products(lines)
    # Products that are rare on their own are in no frequent set.
    common = held.groupBy("product_id").agg(m.rows().alias("_orders")).filter(F.col("_orders") >= min_orders)
    baskets = (held.join(common, "product_id").groupBy("order_id").agg(F.collect_list("product_id").alias("items"))
               .filter(F.size("items") >= min_products).select("items"))
    orders = baskets.count()
    share, parts = (min_orders - 0.5) / max(orders, min_orders), orders // ORDERS_PER_TREE + 8
    found = FPGrowth(itemsCol="items", minSupport=share, numPartitions=parts).fit(baskets.repartition(parts)).freqItemsets
    return found.filter(F.size("items") >= min_products).select(F.array_sort("items").alias("products"), F.col("freq").alias("orders"))
