"""Order analytics: market basket analysis and shipping performance."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    datediff,
    equal_null,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    max_by,
    pmod,
    when,
    xxhash64,
)

from starkiln.functions.money import ratio, total_or_zero
from starkiln.operators.joins import Lookup, attach_all
from starkiln.plans.star import Star
from starkiln.session import materialize

PRODUCTS_PER_CHUNK = 200


def shipping_performance(star: Star, percentile: int = 95) -> DataFrame:
    """Report shipped, unshipped, misdated and late lines and lead time by order month and country.

    A line is misdated if it ships before its order date, and late if it ships after its due date.
    The exact percentile comes from a histogram of days to ship, which avoids sorting the lines.
    """
    days_to_ship = datediff("ship_date", "order_date").alias("days")
    is_late = expr("ship_date >= order_date AND ship_date > due_date")
    group_by = ["order_month", "country"]
    histogram = (
        star.dated()
        .sales("country")
        .groupBy(*group_by, days_to_ship)
        .agg(
            count("*").alias("lines"),
            count_if(is_late).alias("late_lines"),
            F.sum(when(is_late, col("sales_amount"))).alias("late_sales"),
        )
    )
    shipped = expr("if(days >= 0, lines, 0)")
    window = Window.partitionBy(*group_by)
    cumulative = F.sum(shipped).over(window.orderBy("days"))
    total = F.sum(shipped).over(window)
    reaches_percentile = (col("days") >= 0) & (100 * cumulative >= percentile * total)
    return (
        histogram.withColumn("enough_days", when(reaches_percentile, col("days")))
        .groupBy(*group_by)
        .agg(
            F.sum(shipped).alias("shipped_lines"),
            expr("sum(if(days IS NULL, lines, 0)) AS unshipped_lines"),
            expr("sum(if(days < 0, lines, 0)) AS misdated_lines"),
            F.sum("late_lines").alias("late_lines"),
            total_or_zero("late_sales").alias("late_sales"),
            ratio(F.sum(shipped * col("days")), F.sum(shipped)).alias(
                "avg_days_to_ship"
            ),
            F.min("enough_days").alias(f"p{percentile}_days_to_ship"),
        )
    )


def products_bought_together(
    sales: DataFrame, part_size: int = PRODUCTS_PER_CHUNK
) -> DataFrame:
    """Return product pairs that co-occur in at least two orders of silver ``sales``, with lift.

    Pair generation skips products that appear in only one order. It also skips the largest order:
    every qualifying pair occurs in another order too, so that order's contribution can be added
    afterwards from a per-product membership flag.
    """
    items = (
        sales.select("sls_ord_num", "sls_prd_key").toDF("basket", "product").dropna()
    )
    items = materialize(items.distinct())
    basket_sizes = materialize(items.groupBy("basket").agg(count("*").alias("size")))
    order_count, largest_basket = basket_sizes.agg(
        count("*"), max_by("basket", "size")
    ).first()
    is_largest = equal_null("basket", lit(largest_basket))
    products = items.groupBy("product").agg(
        count("*").alias("orders"), count_if(is_largest)
    )
    products = materialize(products.where("orders >= 2"))

    frequent_products = Lookup(products.select("product", "orders"), "product")
    num_chunks = ceil(col("size") / part_size).alias("parts")
    large_baskets = Lookup(
        basket_sizes.select("basket", num_chunks).where("parts > 1"), "basket"
    )
    candidates = attach_all(
        items.where(~is_largest), [frequent_products, large_baskets]
    ).where(isnotnull("orders"))
    pairs = _generate_product_pairs(candidates.fillna({"parts": 1}))
    pair_counts = materialize(pairs.groupBy("product_a", "product_b").count())

    product_lookups = [
        Lookup(
            products.toDF(f"product_{x}", f"orders_{x}", f"in_largest_{x}"),
            f"product_{x}",
        )
        for x in "ab"
    ]
    expected = col("orders_a").cast("double") * col("orders_b")
    return (
        attach_all(pair_counts, product_lookups)
        .withColumn("pair_orders", expr("count + in_largest_a * in_largest_b"))
        .where("pair_orders >= 2")
        .select("product_a", "product_b", "pair_orders", "orders_a", "orders_b")
        .withColumn("lift", col("pair_orders") * float(order_count) / expected)
    )


def _generate_product_pairs(items: DataFrame) -> DataFrame:
    """Generate each unordered product pair once per order.

    Large orders are hashed into chunks, and each pair of chunks is processed as a separate group.
    """
    chunk_id = pmod(xxhash64("product"), "parts")
    replicated = items.withColumns(
        {"own": chunk_id, "other": expr("explode(sequence(0, parts - 1))")}
    )
    chunk_pairs = replicated.groupBy(
        "basket", least("own", "other"), greatest("own", "other")
    ).agg(
        expr("collect_list(product) FILTER (WHERE own <= other) AS firsts"),
        expr("collect_list(product) FILTER (WHERE own >= other) AS seconds"),
        expr("bool_or(own = other) AS is_one_part"),
    )
    pairs = chunk_pairs.withColumn("one", explode("firsts")).withColumn(
        "two", explode("seconds")
    )
    return pairs.where("one < two OR NOT is_one_part").select(
        least("one", "two").alias("product_a"),
        greatest("one", "two").alias("product_b"),
    )
