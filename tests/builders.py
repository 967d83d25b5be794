"""Builders for small test datasets. All people, products and malformed lines are synthetic."""

import random
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DateType, DecimalType, StructType, TimestampNTZType

from starkiln.plans.gold import build_star_from_silver
from starkiln.plans.silver import cleanse
from starkiln.plans.star import Star
from starkiln.schemas import (
    ARCHIVE,
    ARCHIVE_SCHEMA,
    BRONZE_SCHEMAS,
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
    SOURCES,
)
from starkiln.sources.layers import Layer

TODAY = date(2025, 1, 1)

_SCHEMAS = {**BRONZE_SCHEMAS, ARCHIVE: ARCHIVE_SCHEMA}
_PARSERS = {
    DateType: date.fromisoformat,
    TimestampNTZType: datetime.fromisoformat,
    DecimalType: Decimal,
}


def _build_arrow_table(schema: StructType, rows) -> pa.Table:
    """Build an Arrow table, padding short rows with nulls.

    Dates, timestamps and decimals may be given as strings or numbers.
    """

    def parse_value(value, data_type):
        parser = _PARSERS.get(type(data_type))
        return parser(str(value)) if parser and value is not None else value

    records = [
        {
            field.name: parse_value(value, field.dataType)
            for field, value in zip(schema, row)
        }
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_dataframe(spark, schema: str, rows) -> DataFrame:
    """Create a DataFrame, where ``schema`` is a DDL string or the name of a raw table."""
    resolved_schema = _SCHEMAS.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(
        _build_arrow_table(resolved_schema, rows), resolved_schema
    )


def write_parquet(path: Path, table: str, rows) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_build_arrow_table(_SCHEMAS[table], rows), path)


def build_bronze_layer(spark, tables: dict) -> Layer:
    return Layer(lambda table: create_dataframe(spark, table, tables.get(table, [])))


def star_of(spark, tables: dict) -> Star:
    return build_star_from_silver(cleanse(build_bronze_layer(spark, tables), TODAY))


def make_sales_row(order_date, amount, customer=1, product="P1", order="SO1") -> tuple:
    """Return an internally consistent raw order line with a quantity of one."""
    return (
        order,
        product,
        customer,
        order_date,
        order_date,
        order_date,
        amount,
        1,
        amount,
    )


VALID_DELIVERY = {
    CUSTOMERS: ["1,C1, Ada ,Ash,S,F,2020-01-01", "2,C2,Bo,Birch,M,,2020-01-02"],
    PRODUCTS: [
        "1,AA-BB-P1,Tent,10,M ,2019-01-01,",
        "2,AA-BB-P1,Tent,12,M ,2021-01-01 08:00:00,",
    ],
    SALES: [
        "SO1,P1,1,20200105,20200106,20200107,20,1,20",
        "SO2,P1,2,20210301,0,0,,2,15.50",
    ],
    DEMOGRAPHICS: ["NASC1,1990-05-01,Female", "C2,1980-05-01,M"],
    LOCATIONS: ["C-1,DE", "C-2,US"],
    CATEGORIES: ["AA_BB,Camping,Tents,No"],
}


def write_delivery(output_dir: Path, **changes) -> str:
    """Write a small valid delivery as CSV. ``changes`` overrides sources; None omits a source."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for table, lines in {**VALID_DELIVERY, **changes}.items():
        if lines is not None:
            text = "\n".join([",".join(SOURCES[table]), *lines]) + "\n"
            (output_dir / f"{table}.csv").write_text(text, encoding="utf-8")
    return str(output_dir)


_IDS = [None, -5, 0, 2**40, *range(1, 15)]
_CUSTOMER_NUMBERS = [None, "", " ", "c1", *[f"C{n}" for n in range(1, 15)]]
_NAMES = [
    None,
    "",
    "  ",
    "Ada",
    " Ada ",
    "\tAda",
    "ada",
    "Zoë ",
    '"Q"',
    "～",
    "\U0001f6b2",
]
_CODES = [None, "", "M", " m", "F ", "s", "R", "t ", "Male", " female ", "X"]
_DATES = [
    None,
    "1900-01-01",
    "1924-01-01",
    "1975-06-01",
    "1990-12-31",
    "2007-01-01",
    "2016-02-29",
]
_DATES += ["2025-01-01", "2025-01-02"]
_START_TIMESTAMPS = [
    None,
    "2019-01-01",
    "2021-03-01",
    "2021-03-01 09:30:00",
    "2023-12-31 23:59:59",
]
_START_TIMESTAMPS += ["2024-01-01", "2024-06-01"]
_PRODUCT_KEYS = [None, "", "AA-BB", "AA-BB-", "AA_BB-P1", "ZZ-ZZ-P1", "CC-DD-p2"]
_PRODUCT_KEYS += [f"AA-BB-P{n}" for n in range(1, 6)]
_INT_DATES = [
    None,
    0,
    -20200101,
    5489,
    202001011,
    20230230,
    20241301,
    20240100,
    20190615,
    20250301,
]
_INT_DATES += [
    20200131,
    20200229,
    20210101,
    20210301,
    20231231,
    20240101,
    20240601,
    20241231,
] * 3
_AMOUNTS = [
    None,
    "0",
    "-50",
    "0.01",
    "0.05",
    "10",
    "25",
    "99.99",
    "100",
    "500",
    "1000",
    "5000",
]
_AMOUNTS += ["99999999.99"]
_COLUMN_VALUES = {
    CUSTOMERS: [
        _IDS,
        _CUSTOMER_NUMBERS,
        _NAMES,
        _NAMES,
        _CODES,
        _CODES,
        [None, "2020-01-01", "2021-01-01"],
    ],
    PRODUCTS: [
        [None, 1, 2, 3],
        _PRODUCT_KEYS,
        _NAMES,
        _AMOUNTS,
        _CODES,
        _START_TIMESTAMPS,
        _START_TIMESTAMPS,
    ],
    SALES: [
        [None, "", *[f"SO{n}" for n in range(40)]],
        [None, "", "P1 ", "p2", "P9", *[f"P{n}" for n in range(1, 6)] * 2],
        [*_IDS, 99],
        *[_INT_DATES] * 3,
        _AMOUNTS,
        [None, 0, -1, 1, 1, 1, 2, 3, 2**31 - 1, -(2**31)],
        _AMOUNTS,
    ],
    DEMOGRAPHICS: [
        [*_CUSTOMER_NUMBERS, "NASC1", "nasC2", "NASNASC3", " NASC4", "NAS"],
        _DATES,
        _CODES,
    ],
    LOCATIONS: [
        [*_CUSTOMER_NUMBERS, "C-1", "-C-2", "-"],
        [None, " ", "de", " USA", "Chile", "Chile "],
    ],
    CATEGORIES: [
        [None, "AA_BB", "CC_DD", "aa_bb"],
        [None, "Camp", " Camp"],
        _NAMES,
        ["No", None],
    ],
}
_ROW_COUNTS = {
    CUSTOMERS: 45,
    PRODUCTS: 45,
    SALES: 300,
    DEMOGRAPHICS: 25,
    LOCATIONS: 25,
    CATEGORIES: 6,
}


def generate_edge_case_rows(table: str, seed: int) -> list[tuple]:
    """Generate raw rows from a few edge-case values, giving many nulls, ties and duplicates."""
    rng = random.Random(f"{table}{seed}")
    rows = [
        tuple(map(rng.choice, _COLUMN_VALUES[table])) for _ in range(_ROW_COUNTS[table])
    ]
    rows += rng.choices(rows, k=len(rows) // 4)
    rng.shuffle(rows)
    return rows


def generate_edge_case_archive(seed: int) -> list[tuple]:
    """Generate three deliveries of two files per source, with some deliberately malformed lines."""
    rng, archive = random.Random(seed), []
    for delivery_no in (3, 7, 10):
        for table in (*SOURCES, "unknown_source"):
            rows = generate_edge_case_rows(
                table if table in SOURCES else LOCATIONS, seed
            )
            csv_rows = [
                ",".join("" if v is None else str(v) for v in row) for row in rows
            ]
            lines = rng.sample(
                csv_rows, len(csv_rows) * (19 if table == SALES else 10) // 20
            )
            lines += [
                "",
                "   ",
                csv_rows[0] + ",",
                "x" * 60 + csv_rows[1],
                csv_rows[2] + "x" * 60,
                "lonely",
            ]
            lines += ["lonely"] * 25 * (table == DEMOGRAPHICS and delivery_no > 3)
            rng.shuffle(lines)
            for file_lines in (lines[::2], lines[1::2]):
                file_id = len(archive)
                numbered_lines = enumerate([csv_rows[0], *file_lines], start=1)
                archive += [
                    (file_id, line_no, delivery_no, table, text)
                    for line_no, text in numbered_lines
                ]
    rng.shuffle(archive)
    return archive


def write_tables(output_dir: Path, tables: dict) -> str:
    """Write each raw table as three Parquet files. Tables missing from ``tables`` are empty."""
    for table in _SCHEMAS:
        for part in range(3):
            rows = tables.get(table, [])[part::3]
            write_parquet(
                output_dir / f"{table}.parquet" / f"{part}.parquet", table, rows
            )
    return str(output_dir)


def write_edge_case_tables(output_dir: Path, seed: int) -> str:
    tables = {table: generate_edge_case_rows(table, seed) for table in SOURCES}
    return write_tables(
        output_dir, {**tables, ARCHIVE: generate_edge_case_archive(seed)}
    )
