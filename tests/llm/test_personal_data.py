"""Test detection of plain and obfuscated PII. All addresses and numbers are synthetic."""

import random
import re
from hashlib import sha256

import pytest

from starkiln.llm.personal_data import find_spans, mask_personal_data, build_transducers
from starkiln.llm.queries import personal_data_findings
from tests.builders import create_dataframe
from tests.llm.corpora import (
    DOCS_SCHEMA,
    assert_conflicting_columns_preserved,
    documents,
    with_conflicting_columns,
)

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
TRANSDUCER_CHAIN = build_transducers()


def find_expected_spans(text: str) -> list[tuple]:
    def is_valid(kind: str, candidate: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", candidate)][::-1]
        luhn_sum = sum(
            int(c) for i, digit in enumerate(digits) for c in str(digit << i % 2)
        )
        if kind == "ip":
            return max(map(int, candidate.split("."))) <= 255
        if kind == "card":
            return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 10 <= len(digits) <= 15

    matches = [
        (kind, m)
        for kind, pattern in PATTERNS.items()
        for m in re.finditer(pattern, text)
    ]
    spans = [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_report_matches_regex_counts_and_includes_all_regex_spans(spark, tmp_path):
    fragments = [
        "a",
        "_",
        "@",
        "@b.c",
        ".",
        " ",
        "-",
        "+",
        "+1 (",
        "0255",
        "256",
        ".1.2",
        "55501",
    ]
    fragments += ["4111 1111 1111 1111", "\U0001f600", "٣", " dot ", " one", "\n"]
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(1500)
    ] + [None]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    report = personal_data_findings(spark, str(tmp_path)).collect()
    assert len(report) == len(texts)
    for row in report:
        spans = find_expected_spans(texts[row.doc_id] or "")
        span_strings = [":".join(map(str, span)) for span in spans]
        counts = [[span[0] for span in spans].count(kind) for kind in PATTERNS]
        assert row[1:6] == (
            *counts,
            sha256(",".join(span_strings).encode()).hexdigest(),
        )
        assert [
            span for span in row.spans.split(",") if span in span_strings
        ] == span_strings
    assert all(sum(row[column] for row in report) > 20 for column in range(1, 5))


@pytest.mark.parametrize(
    ("kind", "disguise"),
    [
        ("email", "nobody [at] example (dot) com"),
        ("email", "no dot body AT example DOT com"),
        ("email", "nоbоdy＠ехаmple.cоm"),
        ("email", "nobody\u200b@\u200bexample\u200b.com"),
        ("ip", "192[.]0[.]2[.]７"),
        ("ip", "one nine two dot zero dot two dot Seven"),
        ("card", "four one one one 1111 １１１１ 𝟏𝟏𝟏𝟏"),
        ("phone", "plus one (five five five) 555–zero-one-zero-zero"),
    ],
)
def test_obfuscated_span_maps_to_exact_source_offsets(kind, disguise):
    text = f"\U0001f600 ﬁrst two\u00ad words: {disguise}; then nine more"
    (span,) = find_spans(text, TRANSDUCER_CHAIN)
    assert (span.kind, text[span.start : span.end], span.disguised) == (
        kind,
        disguise,
        True,
    )


@pytest.mark.parametrize(
    "text",
    [
        "Look at example.com at one or two.",
        "A dot at noon",
        "someone often",
        "Привет, мир",
    ],
)
def test_ordinary_prose_has_no_spans(text):
    assert find_spans(text, TRANSDUCER_CHAIN) == []


@pytest.mark.parametrize("run", ["a", "7", " ", "a.", " at a", "+1 ", "(", "1."])
def test_detects_spans_after_long_repeated_prefix(run):
    text = run * 100_000 + "; nobody@example.com 0000192.0.2.1"
    assert [span.kind for span in find_spans(text, TRANSDUCER_CHAIN)[-2:]] == [
        "email",
        "ip",
    ]


def test_masking_handles_null_empty_and_duplicate_rows(spark):
    pii_text = "Ask 192.0.2.1@example.com or nobody at example dot com."
    docs_df = with_conflicting_columns(
        create_dataframe(
            spark, DOCS_SCHEMA, [(None, None), (1, ""), *[(2, pii_text)] * 2]
        )
    )
    masked_rows = mask_personal_data(docs_df).collect()
    assert [row.text for row in masked_rows] == [
        None,
        "",
        *["Ask [EMAIL] or [EMAIL]."] * 2,
    ]
    assert_conflicting_columns_preserved(masked_rows)
    assert mask_personal_data(docs_df.limit(0)).collect() == []
