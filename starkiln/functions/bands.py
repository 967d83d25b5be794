"""Banding and segmentation rules for ages, costs, customers and products in reports."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

from starkiln.functions.dates import calendar_months


def segment(rules: Iterable[tuple[Column, str]], default: str) -> Column:
    """Return the first matching rule's label, or ``default``; null conditions count as false."""
    return coalesce(
        *[when(condition, label) for condition, label in rules], lit(default)
    )


@dataclass(frozen=True)
class Bands:
    """Labelled inclusive ranges, matched in order. Null and unmatched values get the default."""

    ranges: Mapping[str, tuple[float, float]]
    default: str

    def label(self, value: Column) -> Column:
        rules = [
            (value.between(low, high), name)
            for name, (low, high) in self.ranges.items()
        ]
        return segment(rules, self.default)


_LOWEST = float("-inf")

# Ages are in years and costs have two decimal places. Labels match the published reports: the
# "30-49" label for ages 30 to 39 is kept for compatibility with existing report output.
LIFE_STAGES = Bands(
    {
        "Child": (0, 9),
        "Teenager": (10, 17),
        "Young Adult": (18, 29),
        "Middle Age": (30, 50),
        "Close to Retirement": (51, 65),
    },
    default="Retired",
)
AGE_GROUPS = Bands(
    {
        "Under 20": (_LOWEST, 19),
        "20-29": (20, 29),
        "30-49": (30, 39),
        "40-49": (40, 49),
    },
    default="Over 50",
)
COST_RANGES = Bands(
    {"Below 100": (_LOWEST, 99.99), "100-500": (100, 500), "500-1000": (500, 1000)},
    default="Above 1000",
)


@dataclass(frozen=True)
class SpendingTiers:
    """Thresholds for classifying customers as VIP, Regular or New.

    Customers whose orders span at least ``months`` are VIP if they spent more than ``spend``, and
    Regular if they spent 0 to ``spend``. All others are New, including negative or null spending.
    """

    months: int = 12
    spend: int = 5000

    def label(self, first_order: str, last_order: str, spending: str) -> Column:
        has_min_tenure = calendar_months(first_order, last_order) >= self.months
        eligible_spend = when(has_min_tenure, col(spending))
        return segment(
            [(eligible_spend > self.spend, "VIP"), (eligible_spend >= 0, "Regular")],
            "New",
        )


@dataclass(frozen=True)
class ProductLevels:
    """Monthly revenue from which a product is Mid-Range, and from which a High-Performer."""

    mid: int = 25000
    high: int = 60000

    def label(self, sales: Column, months: Column) -> Column:
        """Return the product segment, scaling thresholds by ``months`` to avoid inexact division."""
        rules = [
            (sales < months.cast("long") * self.mid, "Low-Performer"),
            (sales < months.cast("long") * self.high, "Mid-Range"),
        ]
        return segment(rules, "High-Performer")


SPENDING_TIERS = SpendingTiers()
PRODUCT_LEVELS = ProductLevels()
