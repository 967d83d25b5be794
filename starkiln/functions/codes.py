"""Mappings from source system codes to business labels."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    lit,
    trim,
    try_element_at,
    upper,
    when,
)

UNKNOWN = "Unknown"
NO_PRODUCT_LINE = "N/A"

# Labels keyed by trimmed, uppercase source system code.
MARITAL_STATUSES = {"S": "Single", "M": "Married"}
CRM_GENDERS = {"M": "Male", "F": "Female"}
ERP_GENDERS = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}
PRODUCT_LINES = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}
COUNTRIES = {
    "DE": "Germany",
    "US": "United States",
    "USA": "United States",
    "": UNKNOWN,
}


def map_codes(column: str, labels: Mapping[str, str], default: str | Column) -> Column:
    """Look up the trimmed, uppercased code in ``labels``, falling back to ``default``."""
    lookup = create_map(*[lit(text) for entry in labels.items() for text in entry])
    return coalesce(try_element_at(lookup, upper(trim(column))), lit(default))


def decode_marital_status(column: str) -> Column:
    """Map a marital status code to ``Single``, ``Married`` or ``Unknown``."""
    return map_codes(column, MARITAL_STATUSES, UNKNOWN)


def standardize_gender(column: str, labels: Mapping[str, str] = ERP_GENDERS) -> Column:
    """Map a gender code to ``Male``, ``Female`` or ``Unknown``.

    The CRM uses single-letter codes only; the ERP also uses full words.
    """
    return map_codes(column, labels, UNKNOWN)


def decode_product_line(column: str) -> Column:
    """Map a product line code to its name, or ``N/A`` if unmapped."""
    return map_codes(column, PRODUCT_LINES, NO_PRODUCT_LINE)


def standardize_country(column: str) -> Column:
    """Expand known country codes and map null or blank to ``Unknown``; leave others unchanged."""
    return map_codes(column, COUNTRIES, coalesce(column, lit(UNKNOWN)))


def resolve_attribute(primary: str, fallback: str, unknown: str = UNKNOWN) -> Column:
    """Return the primary source's value, or the fallback source's if it is null or ``unknown``."""
    primary_value = col(primary)
    return coalesce(
        when(primary_value != unknown, primary_value), fallback, lit(unknown)
    )
