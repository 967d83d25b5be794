"""Customer cohort retention, tier migration, revenue concentration and identity resolution."""

from pyspark.sql import DataFrame, SparkSession

from starkiln.plans import customers
from starkiln.queries.inputs import build_star_schema
from starkiln.queries.sql import spending_tier
from starkiln.queries.star_schema import with_star_ctes
from starkiln.schemas import CUSTOMERS
from starkiln.sources.layers import read_bronze

PURCHASES_SQL = "FROM dated_sales WHERE customer_key NOT NULL"

CUSTOMER_COHORT_RETENTION_SQL = with_star_ctes(
    """
    SELECT cohort_month, date_diff('month', cohort_month, order_date)::INT AS months_since_first,
        cohort_size, count(DISTINCT customer_key) AS active_customers,
        active_customers / cohort_size AS retention,
        sum(sales_amount)::DECIMAL(20, 2) AS total_sales
    FROM purchases JOIN cohorts USING (customer_key) GROUP BY 1, 2, 3
    """,
    purchases=PURCHASES_SQL,
    cohorts="""
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM (SELECT customer_key, min(order_month) AS cohort_month FROM purchases GROUP BY ALL)
    """,
)


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention and sales for customer cohorts defined by first order month."""
    return customers.customer_cohort_retention(build_star_schema(spark, data_dir))


CUSTOMER_TIER_MIGRATION_SQL = with_star_ctes(
    """
    SELECT *, count(*) AS total_customers
    FROM (
        SELECT year_end AS order_year,
            lag(tier, 1, 'None') OVER (PARTITION BY customer_key ORDER BY year_end) AS from_level,
            tier AS to_level
        FROM standings)
    GROUP BY ALL
    """,
    purchases=PURCHASES_SQL,
    standings=f"""
    SELECT customer_key, year_end,
        {spending_tier("min(order_date)", "max(order_date)", "sum(sales_amount)")} AS tier
    FROM purchases JOIN (SELECT DISTINCT order_year AS year_end FROM purchases)
        ON order_year <= year_end
    GROUP BY customer_key, year_end
    """,
)


def customer_tier_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer transitions between spending tiers from one year-end to the next."""
    return customers.customer_tier_migration(build_star_schema(spark, data_dir))


REVENUE_CONCENTRATION_SQL = with_star_ctes("""
    SELECT *, row_number() OVER best_first AS revenue_rank,
        (sum(total_revenue) OVER best_first)::DECIMAL(20, 2) AS running_revenue,
        running_revenue::DOUBLE / nullif(sum(total_revenue) OVER (), 0) AS running_share
    FROM (
        SELECT customer_key, ifnull(sum(sales_amount), 0)::DECIMAL(20, 2) AS total_revenue
        FROM sales WHERE customer_key NOT NULL GROUP BY ALL)
    WINDOW best_first AS (ORDER BY total_revenue DESC, customer_key)
""")


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by revenue and compute the cumulative revenue share (Pareto analysis)."""
    return customers.revenue_concentration(build_star_schema(spark, data_dir))


CUSTOMER_IDENTITY_GROUPS_SQL = """
    WITH RECURSIVE
    held AS (SELECT DISTINCT cst_id, cst_key FROM crm_cust_info WHERE cst_id NOT NULL),
    tied AS (
        SELECT cst_id, min(cst_id) OVER (PARTITION BY cst_key) AS lowest
        FROM held WHERE trim(cst_key, ' ') <> ''),
    linked(here, there) AS (FROM tied UNION SELECT lowest, cst_id FROM tied),
    reach(origin, cst_id) AS (
        SELECT cst_id, cst_id FROM held ANTI JOIN (FROM tied WHERE lowest < cst_id) USING (cst_id)
        UNION SELECT origin, there FROM reach JOIN linked ON here = cst_id AND there > origin)
    SELECT cst_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
    FROM reach GROUP BY cst_id
"""


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer IDs into connected components linked by shared customer numbers."""
    return customers.customer_identity_groups(read_bronze(spark, data_dir)[CUSTOMERS])
