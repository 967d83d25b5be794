"""Customer lifecycle analytics and identity resolution."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    expr,
    isnotnull,
    lag,
    lead,
    zeroifnull,
)

from starkiln.functions.bands import SPENDING_TIERS, SpendingTiers
from starkiln.functions.dates import calendar_months
from starkiln.functions.money import fill_missing, ratio
from starkiln.operators.components import connected_components
from starkiln.operators.joins import Lookup
from starkiln.operators.ordering import add_rank_and_running_total
from starkiln.plans.star import Star
from starkiln.schemas import MONEY_TOTAL
from starkiln.session import materialize

NO_TIER = "None"


def customer_revenue(star: Star, *attributes: str) -> DataFrame:
    """Return ``total_revenue`` for each customer with sales, treating null amounts as 0."""
    revenue = star.totals("customer_key", *attributes, total_revenue="sales_amount")
    return revenue.where(isnotnull("customer_key")).withColumn(
        "total_revenue", fill_missing("total_revenue", kind=MONEY_TOTAL)
    )


def customer_cohort_retention(star: Star) -> DataFrame:
    """Compute monthly retention and sales for cohorts defined by month of first order.

    Sales are aggregated to one row per customer and active month before any window is applied.
    """
    monthly_activity = (
        star.dated()
        .totals("customer_key", "order_month", sales="sales_amount")
        .where(isnotnull("customer_key"))
        .withColumn(
            "cohort_month",
            F.min("order_month").over(Window.partitionBy("customer_key")),
        )
    )
    months_since_first = calendar_months("cohort_month", "order_month").alias(
        "months_since_first"
    )
    cohort_activity = monthly_activity.groupBy("cohort_month", months_since_first).agg(
        count("*").alias("active_customers"),
        F.sum("sales").cast(MONEY_TOTAL).alias("total_sales"),
    )
    # All members of a cohort are active in its first month, so the maximum is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohort_activity.withColumn("cohort_size", cohort_size).select(
        "cohort_month",
        "months_since_first",
        "cohort_size",
        "active_customers",
        ratio("active_customers", "cohort_size").alias("retention"),
        "total_sales",
    )


def customer_tier_migration(
    star: Star, tiers: SpendingTiers = SPENDING_TIERS
) -> DataFrame:
    """Count customers by tier transition between consecutive year ends.

    A tier changes only in a year with orders and carries forward until the customer's next active
    year. Identical tier periods are aggregated before being exploded into the years they span.
    """
    yearly_activity = (
        star.dated()
        .order_spans("customer_key", "order_year")
        .where(isnotnull("customer_key"))
        .withColumnRenamed("order_year", "since")
    )
    customer_window = Window.partitionBy("customer_key").orderBy("since")
    tier_periods = (
        yearly_activity.withColumns(
            {
                "first_order": F.min("first_order").over(customer_window),
                "spending": F.sum("spending").over(customer_window),
                "until": lead("since").over(customer_window) - 1,
            }
        )
        .withColumn("to_level", tiers.label("first_order", "last_order", "spending"))
        .withColumn("came_from", lag("to_level", default=NO_TIER).over(customer_window))
        .groupBy("since", "until", "came_from", "to_level")
        .count()
    )
    from_level = expr("if(order_year = since, came_from, to_level) AS from_level")
    return (
        tier_periods.withColumn(
            "years", collect_set("since").over(Window.partitionBy())
        )
        .withColumn("order_year", explode("years"))
        .where("order_year BETWEEN since AND coalesce(until, order_year)")
        .groupBy("order_year", from_level, "to_level")
        .agg(F.sum("count").alias("total_customers"))
    )


def revenue_concentration(star: Star) -> DataFrame:
    """Rank customers by revenue, with the running total and cumulative share of revenue."""
    ranked_df = add_rank_and_running_total(
        customer_revenue(star),
        order_by=[desc("total_revenue"), "customer_key"],
        amount="total_revenue",
        rank="revenue_rank",
        running="running_revenue",
        overall="_whole",
    )
    return ranked_df.withColumns(
        {
            "running_revenue": col("running_revenue").cast(MONEY_TOTAL),
            "running_share": ratio("running_revenue", "_whole"),
        }
    ).drop("_whole")


def customer_identity_groups(raw_customers: DataFrame) -> DataFrame:
    """Group raw CRM customer ids that are transitively connected by shared customer numbers.

    Ids that share a number are linked to the lowest of them rather than pairwise, so a widely
    shared number adds at most one edge per id. Ids that share no number are left out of the graph.
    """
    id_number_pairs = raw_customers.select("cst_id", "cst_key").where(
        isnotnull("cst_id")
    )
    shared_numbers = (
        id_number_pairs.where("trim(cst_key) <> ''")
        .groupBy("cst_key")
        .agg(F.min("cst_id").alias("lowest"), F.max("cst_id").alias("highest"))
        .where("lowest < highest")
        .drop("highest")
    )
    edges = (
        Lookup(materialize(shared_numbers), "cst_key")
        .attach(id_number_pairs)
        .where("cst_id > lowest")
    )
    components = connected_components(edges, "cst_id", "lowest").toDF(
        "cst_id", "group_id"
    )
    non_root_counts = Lookup(
        materialize(components.groupBy("group_id").count()), "group_id"
    )
    members = (
        id_number_pairs.select("cst_id")
        .distinct()
        .join(components, "cst_id", "left")
        .withColumn("group_id", coalesce("group_id", "cst_id"))
    )
    group_size = (zeroifnull("count") + 1).alias("group_size")
    return non_root_counts.attach(members).select("cst_id", "group_id", group_size)
