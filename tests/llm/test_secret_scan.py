"""Tests for secret scanning, with Python's ``re`` as the reference. All credentials are fake."""

import random
import re
from hashlib import sha256

import pytest

from starkiln.llm.queries import secret_findings
from starkiln.llm.secret_scan import BASE_RULES, BlobLedger, Rule
from tests.builders import create_dataframe
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    with_conflicting_columns,
)

ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
VERSIONS_SCHEMA = "path string, revision int, text string"


def find_expected_spans(text: str) -> list[tuple]:
    rules = [
        ("assign", re.compile(ASSIGNMENT_PATTERN, re.IGNORECASE | re.ASCII), 2, 6),
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
        ("hex", re.compile("[0-9a-f]+"), 0, 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in pattern.finditer(text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture
def ledger(spark, tmp_path):
    return BlobLedger(spark, str(tmp_path / "ledger"))


def test_report_matches_python_regex_reference(spread_spark, tmp_path):
    fragments = [
        "Token",
        "api_key",
        "PASSWD",
        "ſecret",
        "=",
        ": ",
        "'",
        '"',
        " ",
        "\n",
        "\U0001f511",
    ]
    fragments += ["AKIA", "A1B2C3D4", "0123456789ab", "abcde", "token=", "é"]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(400)]
    texts += [None, "", texts[0], "token=token = abcdefg"]
    texts += ["x" * 500_000 + " secret=abcdef" * 20_000]
    documents(spread_spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    report = secret_findings(spread_spark, str(tmp_path)).collect()
    assert sorted(row.doc_id for row in report) == list(range(len(texts)))
    for row in report:
        spans = find_expected_spans(texts[row.doc_id] or "")
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [[span[0] for span in spans].count(rule.kind) for rule in BASE_RULES]
        assert row[1:] == (
            *counts,
            sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )
    assert all(sum(row[column] for row in report) > 10 for column in (1, 2, 3))


def test_scans_only_new_blob_rule_pairs(spark, ledger):
    def scan(rules, *versions):
        count_before = ledger.entries().where("start IS NULL").count()
        rows = ledger.scan(
            create_dataframe(spark, VERSIONS_SCHEMA, versions), rules
        ).collect()
        spans = {
            (row.path, row.revision): [tuple(span) for span in row.findings]
            for row in rows
        }
        return spans, ledger.entries().where("start IS NULL").count() - count_before

    pin_rule = Rule("pin", "[0-9]{4}")
    first_revision = [("a", 1, "pin 123456"), ("b", 1, "pin 123456")]
    assert scan([pin_rule], *first_revision) == (
        {("a", 1): [("pin", 4, 8)], ("b", 1): [("pin", 4, 8)]},
        1,
    )
    second_revision = [("c", 2, "pin 123456"), ("a", 2, "removed")]
    assert scan([pin_rule], *second_revision) == (
        {("c", 2): [("pin", 4, 8)], ("a", 2): []},
        1,
    )
    assert scan([pin_rule], *first_revision, *second_revision)[1] == 0
    six_digit_rule = pin_rule._replace(pattern="[0-9]{6}")
    assert scan([six_digit_rule], *second_revision) == (
        {("c", 2): [("pin", 4, 10)], ("a", 2): []},
        2,
    )
    assert scan([pin_rule], first_revision[0]) == ({("a", 1): [("pin", 4, 8)]}, 0)
    spans, scanned_count = scan(
        [pin_rule], *first_revision, *second_revision, ("d", 3, "0000")
    )
    assert (spans["d", 3], scanned_count) == ([("pin", 0, 4)], 1)


def test_detects_credentials_by_format(spark, ledger):
    secrets = {
        "pem": "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----",
        "jwt": f"eyJ{'m' * 9}.eyJ{'n' * 9}.{'o' * 20}",
        "bearer": f"Bearer {'z' * 24}",
        "login": "://nobody:nothing@",
    }
    text = " ".join(secrets.values())
    (row,) = ledger.scan(documents(spark, [text])).collect()
    assert {span.kind: text[span.start : span.end] for span in row.findings} == secrets


def test_handles_nulls_duplicates_empty_input_and_conflicting_columns(spark, ledger):
    edge_case_rows = [(None, None, None), *[("a", 1, "secret=abcdef")] * 2]
    versions_df = with_conflicting_columns(
        create_dataframe(spark, VERSIONS_SCHEMA, edge_case_rows)
    )
    assert ledger.scan(versions_df.limit(0)).collect() == []
    rows = ledger.scan(
        versions_df.selectExpr("*", "1 AS blob", "2 AS findings")
    ).collect()
    assert sorted(len(row.findings) for row in rows) == [0, 1, 1]
    assert_conflicting_columns_preserved(rows)
