"""Audits that explain differences between layers: cleansing changes, orphans and join fan-out."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    expr,
    inline,
    lit,
    nullif,
    year,
    zeroifnull,
)

from starkiln.functions.codes import UNKNOWN, resolve_attribute
from starkiln.functions.dates import parse_int_date
from starkiln.functions.money import total_or_zero
from starkiln.operators.versions import filter_current_versions
from starkiln.plans import gold
from starkiln.plans.silver import (
    Rules,
    demographic_rules,
    location_rules,
    product_rules,
    sales_rules,
)
from starkiln.plans.star import Star
from starkiln.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    MONEY_TOTAL,
    PRODUCTS,
    SALES,
    SALES_DATE_COLUMNS,
)
from starkiln.sources.layers import Layer


def layer_reconciliation(
    bronze_sales: DataFrame, silver_sales: DataFrame, star: Star
) -> DataFrame:
    """Reconcile row counts and sales per order year across layers, with cleansing and join deltas.

    Each layer is aggregated independently, so the report also exposes stale layers.
    """
    orphan_sales = expr("if(is_orphan, sales_amount, NULL)")
    layer_totals = [
        bronze_sales.groupBy(
            year(parse_int_date("sls_order_dt")).alias("order_year")
        ).agg(
            count("*").alias("bronze_rows"), F.sum("sls_sales").alias("bronze_total")
        ),
        silver_sales.groupBy(year("sls_order_dt").alias("order_year")).agg(
            F.sum("sls_sales").alias("silver_total")
        ),
        star.sales_with_orphans()
        .groupBy("order_year")
        .agg(
            count("*").alias("gold_rows"),
            F.sum("sales_amount").alias("gold_total"),
            F.sum(orphan_sales).alias("orphan_total"),
        ),
    ]
    total_cols = ["bronze_total", "silver_total", "gold_total", "orphan_total"]
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), layer_totals)
        .groupBy("order_year")
        .agg(
            *[
                zeroifnull(F.sum(name)).alias(name)
                for name in ("bronze_rows", "gold_rows")
            ],
            *[total_or_zero(name).alias(name) for name in total_cols],
        )
        .withColumns(
            {
                "repair_delta": expr("silver_total - bronze_total").cast(MONEY_TOTAL),
                "join_delta": expr("gold_total - silver_total").cast(MONEY_TOTAL),
            }
        )
    )


def cleansing_audit(bronze: Layer, as_of: date) -> DataFrame:
    """Count the values that the silver rules fill, set to null, change or keep, per column."""
    all_product_rules = product_rules()
    rules_by_table = {
        PRODUCTS: {
            column: all_product_rules[column] for column in ("prd_cost", "prd_line")
        },
        SALES: sales_rules(),
        DEMOGRAPHICS: demographic_rules(as_of),
        LOCATIONS: location_rules(),
    }
    change_counts = [
        _count_rule_changes(table, bronze[table], rules)
        for table, rules in rules_by_table.items()
    ]
    return reduce(DataFrame.union, change_counts)


def _count_rule_changes(table: str, raw_df: DataFrame, rules: Rules) -> DataFrame:
    """Count changes for all columns in one scan. Parsing an integer as a date is not a change."""

    def build_counts_expr(column: str) -> Column:
        changed_condition = (
            "false" if column in SALES_DATE_COLUMNS else f"{column} <> new_{column}"
        )
        return expr(f"""struct(
                '{table}' AS table_name,
                '{column}' AS column_name,
                count_if({column} IS NULL AND new_{column} IS NOT NULL) AS filled,
                count_if({column} IS NOT NULL AND new_{column} IS NULL) AS nulled,
                count_if({changed_condition}) AS changed,
                count(*) AS _rows
            )""")

    return (
        raw_df.withColumns({f"new_{column}": rule for column, rule in rules.items()})
        .agg(array(*map(build_counts_expr, rules)).alias("columns"))
        .select(inline("columns"))
        .withColumn("unchanged", expr("_rows - filled - nulled - changed"))
        .drop("_rows")
    )


def join_key_audit(silver: Layer) -> DataFrame:
    """Find join keys with no match or multiple matches in each of the star schema's five joins."""
    customer_numbers = silver[CUSTOMERS].select("cst_key")
    joins = {
        "customer_demographics": (customer_numbers, silver[DEMOGRAPHICS].select("cid")),
        "customer_location": (customer_numbers, silver[LOCATIONS].select("cid")),
        "product_category": (
            filter_current_versions(silver[PRODUCTS], "prd_end_dt").select("cat_id"),
            silver[CATEGORIES].select("id"),
        ),
        "sale_product": (
            silver[SALES].select("sls_prd_key"),
            gold.product_dimension(silver).members.select("product_number"),
        ),
        "sale_customer": (
            silver[SALES].select("sls_cust_id"),
            gold.customer_dimension(silver).members.select("customer_id"),
        ),
    }
    return reduce(
        DataFrame.union,
        [_find_join_key_violations(name, *sides) for name, sides in joins.items()],
    )


def _find_join_key_violations(
    join_name: str, left: DataFrame, right: DataFrame
) -> DataFrame:
    """Find orphan and fan-out keys, pre-aggregating both sides so the audit cannot fan out."""

    def count_by_key(keys_df: DataFrame, count_col: str) -> DataFrame:
        return keys_df.toDF("key").groupBy("key").count().toDF("key", count_col)

    return (
        count_by_key(left, "left_rows")
        .join(count_by_key(right, "matches"), "key", "left")
        .where("matches IS DISTINCT FROM 1")
        .selectExpr(
            f"'{join_name}' AS link_name",
            "string(key) AS key_value",
            "left_rows",
            "coalesce(matches, 0) AS right_rows",
            "if(matches IS NULL, 'orphan', 'fan_out') AS problem",
        )
    )


def gender_source_agreement(customers: DataFrame, demographics: DataFrame) -> DataFrame:
    """Count each CRM and ERP gender pair, with its resolved dimension value and a conflict flag."""
    pair_counts = (
        gold.join_erp_tables(customers, demographics)
        .groupBy("cst_gender", "gen")
        .count()
        .toDF("crm_gender", "erp_gender", "pair_count")
    )
    is_conflict = nullif("crm_gender", lit(UNKNOWN)) != nullif(
        "erp_gender", lit(UNKNOWN)
    )
    return pair_counts.select(
        "crm_gender",
        "erp_gender",
        resolve_attribute("crm_gender", "erp_gender").alias("resolved_gender"),
        coalesce(is_conflict, lit(False)).alias("is_conflict"),
        "pair_count",
    )
