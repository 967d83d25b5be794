"""Tests for CSV ingestion and line validation. Malformed lines are corrupted on purpose."""

import gzip
import random
import re
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.types import IntegerType, VarcharType

from starkiln.schemas import (
    ARCHIVE,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
    SOURCES,
)
from starkiln.sources.archive import (
    delivery_folder,
    restore_files,
    validate_source_lines,
)
from starkiln.sources.extracts import (
    SOURCE_FILE,
    ingest_csv,
    find_extract_paths,
    read_extract,
    validate_lines,
)
from tests.builders import create_dataframe
from tests.comparison import assert_same_rows, sort_rows

BOUNDARY_INTEGERS = [
    sign * (2**bits + n)
    for bits in (31, 63)
    for sign in (1, -1)
    for n in (-9, -1, 0, 1)
]
INTEGERS = [
    "7",
    "-0",
    "007",
    "0" * 30 + "5",
    *map(str, BOUNDARY_INTEGERS),
    "+5",
    " 5",
    "5.0",
    "1e3",
    "-",
    "٣",
]
DATES = [
    "2024-02-29",
    "2023-02-29",
    "0000-01-01",
    "2024-3-1",
    "2024-03-01 ",
    "20240301",
]
TIMES = ["", " 09:30:00", " 23:59:59"]
TIMES += [" 24:00:00", " 09:30", "T09:30:00", " 09:30:60", " 09:30:00.5"]
RAW_VALUES_BY_TYPE = {
    "int": INTEGERS,
    "bigint": INTEGERS,
    "decimal(10,2)": [
        "12",
        "-12.4",
        "99999999.99",
        "100000000",
        "1.234",
        "1.",
        ".5",
        "1e2",
        "NaN",
    ],
    "date": DATES,
    "timestamp_ntz": [day + time for day in DATES[:2] for time in TIMES],
}


def parse_field(text, data_type):
    """Parse ``text`` as ``data_type``, raising ValueError if it is invalid for that type."""
    type_name = data_type.simpleString()
    if text == "" or isinstance(data_type, VarcharType):
        return text or None
    if type_name in ("int", "bigint") and re.fullmatch("-?[0-9]+", text):
        limit = 2**31 if type_name == "int" else 2**63
        if -limit <= int(text) < limit:
            return int(text)
    if type_name.startswith("decimal") and re.fullmatch(
        r"-?[0-9]{1,8}(\.[0-9]{1,2})?", text
    ):
        return Decimal(text)
    if type_name == "date" and str(date.fromisoformat(text)) == text:
        return date.fromisoformat(text)
    if type_name == "timestamp_ntz" and str(datetime.fromisoformat(text)) in (
        text,
        f"{text} 00:00:00",
    ):
        return datetime.fromisoformat(text)
    raise ValueError(text)


def split_valid_and_rejected(lines, schema):
    valid_rows, rejected_rows = [], []
    for line in lines:
        fields = list(zip(line.split(","), schema.values()))
        try:
            if line.count(",") != len(schema) - 1:
                rejected_rows.append((line, "field_count"))
                continue
            row = [parse_field(*field) for field in fields]
        except ValueError:
            rejected_rows.append((line, "bad_value"))
            continue
        if any(
            len(text) > getattr(data_type, "length", len(text))
            for text, data_type in fields
        ):
            rejected_rows.append((line, "too_long"))
        else:
            valid_rows.append(row)
    return valid_rows, rejected_rows


def generate_random_lines(table, count=1500):
    rng = random.Random(table)

    def generate_field(data_type):
        if isinstance(data_type, VarcharType):
            max_length_text = "\U0001f6b2" * data_type.length
            options = ["a", " ", ' "b', '""', "\\", "#", "\0c", "d\r", "\re", "null"]
            options += [max_length_text, max_length_text + "x"]
        else:
            options = RAW_VALUES_BY_TYPE[data_type.simpleString()]
        return rng.choice(
            [options[0], options[0], "", rng.choice(options), rng.choice(options)]
        )

    rows = [
        [generate_field(data_type) for data_type in SOURCES[table].values()]
        for _ in range(count)
    ]
    malformed_rows = [[*row, ""] for row in rows[:20]] + [
        ["x", *row[2:]] for row in rows[:20]
    ]
    return [",".join(row) for row in rows + malformed_rows]


@pytest.mark.parametrize("table", [PRODUCTS, SALES, DEMOGRAPHICS])
def test_archive_and_file_validation_match_reference_parser(spark, tmp_path, table):
    lines = generate_random_lines(table)
    valid_rows, rejected_rows = split_valid_and_rejected(lines, SOURCES[table])
    assert len(valid_rows) > 100
    assert {reason for _, reason in rejected_rows} == {
        "field_count",
        "bad_value",
        "too_long",
    }

    numbered_lines = enumerate([lines[0], "", *lines, "  "], start=1)
    archive_df = create_dataframe(
        spark, ARCHIVE, [(1, n, 1, table, text) for n, text in numbered_lines]
    )
    restore_files(archive_df, f"{tmp_path}/files", lines_per_piece=400)
    paths = find_extract_paths(spark, delivery_folder(f"{tmp_path}/files", 1), table)
    file_result = read_extract(spark, paths, SOURCES[table])
    for result in (validate_source_lines(archive_df, table), file_result):
        assert_same_rows(result.accepted(), valid_rows)
        assert_same_rows(result.rejected(), rejected_rows)
    assert_same_rows(
        file_result.judged().where("reject IS NULL").drop("reject"), valid_rows
    )
    assert file_result.rejected(SOURCE_FILE).select(SOURCE_FILE).distinct().count() == 1


def test_accepts_exactly_the_valid_calendar_dates(spark):
    date_strings = [f"{year:04}-02-29" for year in range(10000)]
    date_strings += [
        f"2023-{month:02}-{day:02}" for month in range(14) for day in range(33)
    ]
    lines = [f",{date_string}," for date_string in date_strings]
    valid_rows, _ = split_valid_and_rejected(lines, SOURCES[DEMOGRAPHICS])
    result = validate_lines(
        create_dataframe(spark, "line_text string", zip(lines)), SOURCES[DEMOGRAPHICS]
    )
    assert_same_rows(result.accepted(), valid_rows)


def test_skips_one_header_per_file_regardless_of_content_or_partitioning(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    (tmp_path / "unix.csv").write_bytes(b"cid,cntry\n" + b"cid,cntry\n" * 500)
    (tmp_path / "windows.csv").write_bytes(
        b"\xef\xbb\xbfsomething else\r\nC1,DE\r\n\r\nC2,\r\n"
    )
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b"a,b,c\nC3, US "))
    df = ingest_csv(session, str(tmp_path), SOURCES[LOCATIONS])
    assert_same_rows(
        df, [("cid", "cntry")] * 500 + [("C1", "DE"), ("C2", None), ("C3", " US ")]
    )


def test_count_and_column_pruning_still_exclude_malformed_lines(spark, tmp_path):
    (tmp_path / "lines.csv").write_text("header\na,b|1\nc|x\nd|2|3\ne\n")
    df = ingest_csv(
        spark, str(tmp_path), {"name": VarcharType(5), "n": IntegerType()}, sep="|"
    )
    assert df.count() == 1
    assert sort_rows(df.select("name")) == [("a,b",)]


def test_missing_or_blank_header_does_not_drop_data_rows(spark, tmp_path):
    archive_rows = [(1, 2, 1, LOCATIONS, "C1,DE")]
    archive_rows += [(2, 1, 1, LOCATIONS, " "), (2, 2, 1, LOCATIONS, "C2,US")]
    restore_files(create_dataframe(spark, ARCHIVE, archive_rows), f"{tmp_path}/files")
    df = ingest_csv(spark, f"{tmp_path}/files", SOURCES[LOCATIONS])
    assert sort_rows(df) == [("C1", "DE"), ("C2", "US")]


@pytest.mark.parametrize("header", ["", "   ", "\t", "C0,FR"])
def test_first_physical_line_is_always_treated_as_header(spark, tmp_path, header):
    for name in "abc":
        (tmp_path / f"{name}.csv").write_text(f"{header}\nC-1,DE\nC-2,US\n")
    result = read_extract(spark, str(tmp_path), SOURCES[LOCATIONS])
    assert sort_rows(result.accepted()) == [("C-1", "DE")] * 3 + [("C-2", "US")] * 3
    assert result.rejected().isEmpty()


def test_line_counts_reconcile_across_many_small_files(spark, tmp_path):
    valid_lines = ["a,b", ",", "\t,\t"]
    malformed_lines = ["\t", "\x00", " \x1f ", "a,b,c"]
    blank_lines = ["", "  "]
    for file_index in range(40):
        (tmp_path / f"{file_index}.csv").write_text(
            "\n".join(["a,b", *malformed_lines, *blank_lines, *valid_lines])
        )
    result = read_extract(spark, str(tmp_path), SOURCES[LOCATIONS])
    assert result.accepted().count() == 40 * len(valid_lines)
    assert_same_rows(
        result.rejected(), [(line, "field_count") for line in malformed_lines] * 40
    )
    coalesced_df = (
        create_dataframe(spark, LOCATIONS, []).union(result.accepted()).coalesce(1)
    )
    assert coalesced_df.count() == 40 * len(valid_lines)


def test_ignores_backup_files_unless_path_is_explicit(spark, tmp_path):
    source_dir = tmp_path / LOCATIONS
    source_dir.mkdir()
    (source_dir / "a.csv.bak").write_text("header\nC0,FR\n")
    assert find_extract_paths(spark, str(tmp_path), LOCATIONS) == []
    (source_dir / "A.CSV").write_text("header\nC1,DE\n")
    paths = find_extract_paths(spark, str(tmp_path), LOCATIONS)
    assert sort_rows(ingest_csv(spark, paths, SOURCES[LOCATIONS])) == [("C1", "DE")]
    assert sort_rows(
        ingest_csv(spark, f"{source_dir}/a.csv.bak", SOURCES[LOCATIONS])
    ) == [("C0", "FR")]


def test_source_discovery_is_case_insensitive(spark, tmp_path):
    names = ["crm/Cust_Info.CSV", "crm_cust_info/a.csv", "crm_cust_info.csv.bak"]
    names += ["crm/cust_info_old.csv", "loc_a101/_SUCCESS"]
    for name in names:
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).touch()
    paths = find_extract_paths(spark, str(tmp_path), CUSTOMERS)
    assert paths == [f"{tmp_path}/crm/Cust_Info.CSV", f"{tmp_path}/crm_cust_info"]
    assert find_extract_paths(spark, str(tmp_path), LOCATIONS) == []
    assert find_extract_paths(spark, f"{tmp_path}/nowhere", CUSTOMERS) == []
