"""Built-in data quality checks and value profiles for the warehouse."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from starkiln.functions.codes import standardize_gender
from starkiln.operators import checks
from starkiln.plans.silver import SALES_AMOUNTS
from starkiln.schemas import (
    CATEGORIES,
    DEMOGRAPHICS,
    PRODUCTS,
    SALES,
    SALES_DATE_COLUMNS,
)
from starkiln.sources.layers import Layer
from starkiln.sources.warehouse import BRONZE, SILVER

# Birth dates before this date are treated as invalid.
EARLIEST_BIRTH_DATE = date(1924, 1, 1)


@dataclass(frozen=True)
class QualityCheck:
    """A data quality query on one table. Checks should return no rows; profiles are for review."""

    layer: str
    table: str
    query: Callable[[DataFrame], DataFrame]
    is_profile: bool = False

    def findings(self, bronze: Layer, silver: Layer) -> DataFrame:
        """Apply the query to the table in the configured layer and return the resulting rows."""
        return self.query((bronze if self.layer == BRONZE else silver)[self.table])

    def status(self, row_count: int) -> str:
        """Return ``pass`` or ``fail`` for a check, and ``review`` for a profile."""
        if self.is_profile:
            return "review"
        return "fail" if row_count else "pass"


def build_quality_checks(as_of: date) -> dict[str, QualityCheck]:
    """Return the checks keyed by name. Bronze checks catch issues that cleansing would mask."""
    order_date, *later_dates = SALES_DATE_COLUMNS
    return {
        "check_primary_key": QualityCheck(
            BRONZE, DEMOGRAPHICS, lambda df: checks.check_primary_key(df, ["cid"])
        ),
        "check_int_dates": QualityCheck(
            BRONZE, SALES, lambda df: checks.check_int_dates(df, "sls_due_dt")
        ),
        "check_birth_dates": QualityCheck(
            BRONZE,
            DEMOGRAPHICS,
            lambda df: checks.check_date_range(df, "bdate", EARLIEST_BIRTH_DATE, as_of),
        ),
        "profile_gender_codes": QualityCheck(
            BRONZE,
            DEMOGRAPHICS,
            lambda df: checks.profile_code_mapping(
                df, "gen", standardize_gender("gen")
            ),
            is_profile=True,
        ),
        "profile_subcategories": QualityCheck(
            BRONZE,
            CATEGORIES,
            lambda df: checks.profile_values(df, "subcat"),
            is_profile=True,
        ),
        "check_untrimmed_names": QualityCheck(
            SILVER, PRODUCTS, lambda df: checks.check_untrimmed(df, "prd_nm")
        ),
        "check_product_costs": QualityCheck(
            SILVER, PRODUCTS, lambda df: checks.check_non_negative(df, "prd_cost")
        ),
        "check_date_order": QualityCheck(
            SILVER,
            SALES,
            lambda df: checks.check_date_order(df, order_date, later_dates),
        ),
        "check_sales_consistency": QualityCheck(
            SILVER, SALES, lambda df: checks.check_sales_consistency(df, *SALES_AMOUNTS)
        ),
        "check_untrimmed_categories": QualityCheck(
            SILVER,
            CATEGORIES,
            lambda df: checks.check_untrimmed_any(df, ["cat", "subcat", "maintenance"]),
        ),
        "profile_product_lines": QualityCheck(
            SILVER,
            PRODUCTS,
            lambda df: checks.profile_values(df, "prd_line"),
            is_profile=True,
        ),
        "silver_categories": QualityCheck(
            SILVER, CATEGORIES, lambda df: df, is_profile=True
        ),
    }
