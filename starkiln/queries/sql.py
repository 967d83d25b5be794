"""Building blocks for the DuckDB statements that stand beside the queries."""

from collections.abc import Iterable

from starkiln.queries.inputs import REPORTING_DATE

REPORTING_DATE_SQL = f"DATE '{REPORTING_DATE}'"


def with_ctes(statement: str, **relations: str) -> str:
    """A self-contained statement that reads other statements' results under the given names."""
    definitions = ",\n".join(f"{name} AS ({text})" for name, text in relations.items())
    return f"WITH {definitions}\nSELECT * FROM ({statement})"


def union_all(statements: Iterable[str]) -> str:
    """The rows of all statements, under the first one's column names."""
    return "\nUNION ALL\n".join(
        f"SELECT * FROM ({statement})" for statement in statements
    )


def exact_quotient(numerator: str, denominator: str, places: int) -> str:
    """Divide amounts and round halves away from zero in integers, as DuckDB would use doubles."""
    top = f"(({numerator}) * 100)::HUGEINT"
    bottom = f"nullif(({denominator}) * 100, 0)::HUGEINT"
    units = f"(2 * abs({top}) * {10**places} + abs({bottom})) // (2 * abs({bottom}))"
    signed = f"(sign({top}) * sign({bottom}) * ({units}))::DECIMAL(30, 0)"
    return f"({signed} * {10**-places:.{places}f})"


def spending_tier(first_order: str, last_order: str, spending: str) -> str:
    """The tier label, from SQL for a customer's first and last order date and spending."""
    qualifies = (
        f"date_diff('month', {first_order}, {last_order}) >= 12 AND {spending} >= 0"
    )
    return f"if({qualifies}, if({spending} > 5000, 'VIP', 'Regular'), 'New')"
