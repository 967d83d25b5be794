"""Registry of named analyses that run against the persisted warehouse layers."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, timedelta
from functools import cached_property

from pyspark.sql import DataFrame

from starkiln.jobs.gold import published_star
from starkiln.plans import (
    audits,
    customers,
    estimates,
    exploration,
    models,
    segments,
    trends,
)
from starkiln.plans.margins import margin_at_order_date
from starkiln.plans.orders import products_bought_together, shipping_performance
from starkiln.plans.reports import customer_report, product_report
from starkiln.plans.star import Star
from starkiln.schemas import (
    CUSTOMER_REPORT,
    CUSTOMERS,
    DEMOGRAPHICS,
    PRODUCT_REPORT,
    PRODUCTS,
    SALES,
)
from starkiln.sources.layers import Layer
from starkiln.sources.warehouse import BRONZE, GOLD, SILVER, Warehouse


@dataclass
class _AnalysisInputs:
    """Lazily loaded inputs, so only the tables an analysis reads need to exist."""

    warehouse: Warehouse
    as_of: date

    @cached_property
    def bronze(self) -> Layer:
        return self.warehouse.layer(BRONZE)

    @cached_property
    def silver(self) -> Layer:
        return self.warehouse.layer(SILVER)

    @cached_property
    def gold(self) -> Layer:
        return self.warehouse.layer(GOLD)

    @cached_property
    def star(self) -> Star:
        return published_star(self.warehouse)

    @property
    def customers(self) -> DataFrame:
        return self.star.customers.members

    @property
    def products(self) -> DataFrame:
        return self.star.products.members

    @property
    def a_year_ago(self) -> date:
        return date(self.as_of.year - 1, self.as_of.month, 1) + timedelta(
            self.as_of.day - 1
        )


ANALYSES: dict[str, Callable[[_AnalysisInputs], DataFrame]] = {
    "customer_report": lambda s: customer_report(s.star, s.as_of),
    "product_report": lambda s: product_report(s.star, s.as_of),
    "product_report_detail": lambda s: product_report(s.star, s.as_of, detail=True),
    "distinct_countries": lambda s: exploration.distinct_countries(s.customers),
    "product_hierarchy": lambda s: exploration.product_hierarchy(s.products),
    "total_sales": lambda s: exploration.sales_measures(s.star).select("total_sales"),
    "items_sold": lambda s: exploration.sales_measures(s.star).select("items_sold"),
    "avg_price": lambda s: exploration.sales_measures(s.star).select("avg_price"),
    "total_orders": lambda s: exploration.total_orders(s.star),
    "total_products": lambda s: exploration.total_products(s.products),
    "total_customers": lambda s: exploration.total_customers(s.customers),
    "ordering_customers": lambda s: exploration.ordering_customers(s.star),
    "key_metrics": lambda s: exploration.key_metrics(s.star),
    "customers_by_country": lambda s: exploration.customers_by_country(s.customers),
    "customers_by_gender": lambda s: exploration.customers_by_gender(s.customers),
    "products_by_category": lambda s: exploration.products_by_category(s.products),
    "avg_cost_by_category": lambda s: exploration.avg_cost_by_category(s.products),
    "revenue_by_category": lambda s: exploration.revenue_by_category(s.star),
    "revenue_by_customer": lambda s: exploration.revenue_by_customer(s.star),
    "quantity_by_country": lambda s: exploration.quantity_by_country(s.star),
    "quantity_by_country_product": lambda s: exploration.quantity_by_country_product(
        s.star
    ),
    "top_products": lambda s: exploration.top_products(s.star),
    "bottom_products": lambda s: exploration.bottom_products(s.star),
    "top_customers": lambda s: exploration.top_customers(s.star),
    "fewest_orders_customers": lambda s: exploration.fewest_orders_customers(s.star),
    "top_products_per_country": lambda s: exploration.top_products_per_country(s.star),
    "sales_by_year": lambda s: trends.sales_by_year(s.star),
    "sales_by_month": lambda s: trends.sales_by_month(s.star),
    "running_sales_ytd": lambda s: trends.running_sales_ytd(s.star),
    "running_sales_all_time": lambda s: trends.running_sales_all_time(s.star),
    "product_yoy_performance": lambda s: trends.product_yoy_performance(s.star),
    "margin_at_order_date": lambda s: margin_at_order_date(
        s.silver[SALES], s.silver[PRODUCTS]
    ),
    "shipping_performance": lambda s: shipping_performance(s.star),
    "products_bought_together": lambda s: products_bought_together(s.silver[SALES]),
    "category_share": lambda s: segments.category_share(s.star),
    "age_segments": lambda s: segments.age_segments(s.star, s.as_of),
    "cost_segments": lambda s: segments.cost_segments(s.products),
    "spend_segments": lambda s: segments.spend_segments(s.star),
    "sales_subtotals": lambda s: segments.sales_subtotals(s.star),
    "segment_revenue_matrix": lambda s: segments.segment_revenue_matrix(
        s.star, s.gold[CUSTOMER_REPORT], s.gold[PRODUCT_REPORT]
    ),
    "customer_cohort_retention": lambda s: customers.customer_cohort_retention(s.star),
    "customer_tier_migration": lambda s: customers.customer_tier_migration(s.star),
    "revenue_concentration": lambda s: customers.revenue_concentration(s.star),
    "customer_identity_groups": lambda s: customers.customer_identity_groups(
        s.bronze[CUSTOMERS]
    ),
    "layer_reconciliation": lambda s: audits.layer_reconciliation(
        s.bronze[SALES], s.silver[SALES], s.star
    ),
    "cleansing_audit": lambda s: audits.cleansing_audit(s.bronze, s.as_of),
    "join_key_audit": lambda s: audits.join_key_audit(s.silver),
    "gender_source_agreement": lambda s: audits.gender_source_agreement(
        s.silver[CUSTOMERS], s.silver[DEMOGRAPHICS]
    ),
    "approx_sales_trend": lambda s: estimates.approx_sales_trend(s.silver[SALES]),
    "approx_spend_percentiles": lambda s: estimates.approx_spend_percentiles(s.star),
    "approx_source_profile": lambda s: estimates.approx_source_profile(s.bronze),
    "customer_clusters": lambda s: models.customer_clusters(s.gold[CUSTOMER_REPORT]),
    "repeat_purchase_scores": lambda s: models.repeat_purchase_scores(
        s.star, s.a_year_ago
    ),
    "category_sales_forecast": lambda s: models.category_sales_forecast(
        s.star, s.as_of
    ),
}


def run_analysis(warehouse: Warehouse, name: str, as_of: date) -> DataFrame:
    """Run one of ``ANALYSES`` with default parameters; call its plan directly to override them."""
    return ANALYSES[name](_AnalysisInputs(warehouse, as_of))
