"""PII detection and masking for plain or obfuscated e-mail, IP, card and phone identifiers.

A chain of transducers normalises homoglyphs, spelled-out digits and "at" and "dot" obfuscations.
Each step tracks offsets between its input and output, so a span detected in the normalised text
maps back to the exact source characters. No shuffle is needed, and every pattern runs in time
linear in the text length.
"""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnotnull, when

from starkiln.llm.words import text_udf

# Maps Cyrillic and Greek letters and the ideographic full stop to their ASCII look-alikes.
HOMOGLYPHS = dict(
    zip(
        "аеіјорсѕухАВЕІЈКМНОРСЅТХαικνορυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ。",
        "aeijopcsyxABEIJKMHOPCSTXaikvopuABEZHIKMNOPTYX.",
        strict=True,
    )
)
DIGIT_NAMES = "zero one two three four five six seven eight nine".split()

_SPANS_TYPE = "array<struct<kind: string, start: int, end: int, disguised: boolean>>"
_HOMOGLYPH_CODE_POINT_LIMIT = 0x20000


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    disguised: bool


class Detector:
    """Finds the leftmost, non-overlapping matches of ``pattern`` that pass ``is_valid``.

    ``clue`` is a cheap prefilter regex that must match for ``pattern`` to match. A match that fails
    at the start of a run of ``opening`` characters fails throughout it, so the run is skipped.
    """

    def __init__(
        self,
        pattern: str,
        is_valid: Callable[[str], bool],
        clue: str,
        opening: str = "",
    ):
        self._pattern = re.compile(pattern)
        self._is_valid = is_valid
        self._clue = re.compile(clue)
        self._at_run_start = re.compile(
            f"(?<!{opening}){pattern}" if opening else pattern
        )

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        match = self._clue.search(text) and self._at_run_start.search(text)
        while match:
            if self._is_valid(match[0]):
                yield match.span()
            end = match.end()
            match = self._pattern.match(text, end) or self._at_run_start.search(
                text, end
            )


def _is_ip(address: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in address.split("."))


def _is_card(number: str) -> bool:
    """Check that the number has 14 to 19 digits and a valid Luhn checksum."""
    digits = [int(digit) for digit in reversed(number) if digit.isdigit()]
    doubled_sum = sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 14 <= len(digits) <= 19 and (sum(digits[::2]) + doubled_sum) % 10 == 0


def _is_phone(number: str) -> bool:
    return 10 <= sum(map(str.isdigit, number)) <= 15


DETECTORS = {
    "email": Detector(
        r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
        is_valid=bool,
        clue="@",
        opening="[A-Za-z0-9._%+-]",
    ),
    "ip": Detector(
        r"[0-9]++(?:\.[0-9]++){3}", _is_ip, clue=r"\.[0-9]", opening="[0-9]"
    ),
    "card": Detector(r"[0-9](?:[ -]?[0-9])+", _is_card, clue=""),
    "phone": Detector(r"\+[0-9][ ().0-9-]+[0-9]", _is_phone, clue=""),
}


class Transducer(NamedTuple):
    """A rule that replaces each match of ``pattern`` with ``rewrite(match)``."""

    pattern: re.Pattern
    rewrite: Callable[[re.Match], str]


class AlignedText:
    """A transducer's output ``text``, with an offset mapping back to its input."""

    def __init__(self, source: str, transducer: Transducer):
        self._starts, self._edits = [], []
        parts, cursor, output_length = [], 0, 0
        for match in transducer.pattern.finditer(source):
            replacement = transducer.rewrite(match)
            if replacement != match[0]:
                parts += [source[cursor : match.start()], replacement]
                self._starts.append(output_length + match.start() - cursor)
                output_length = self._starts[-1] + len(replacement)
                cursor = match.end()
                self._edits.append((output_length, *match.span()))
        self.text = "".join([*parts, source[cursor:]])

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        return self._origin(start)[0], self._origin(end - 1)[1]

    def _origin(self, position: int) -> tuple[int, int]:
        """Return the source span that produced the output character at ``position``."""
        edit_index = bisect_right(self._starts, position) - 1
        end, source_start, source_end = (
            self._edits[edit_index] if edit_index >= 0 else (0, 0, 0)
        )
        if position < end:
            return source_start, source_end
        return source_end + position - end, source_end + position - end + 1


def build_transducers() -> list[Transducer]:
    """Return the normalisation steps in the order they are applied."""
    folding_map = _build_ascii_folding_map()
    flags = re.IGNORECASE | re.ASCII
    digit_name = "|".join(DIGIT_NAMES)
    spelled_digits = re.compile(
        rf"\b({digit_name})\b(?:[ -](?=(?:{digit_name})\b))?", flags
    )

    def bracketed_pattern(symbol: str) -> str:
        return rf" {{0,3}}[\[({{<] ?(?:{symbol}) ?[\])}}>] {{0,3}}"

    dot = rf"{bracketed_pattern('dot|[.]')}| dot (?=\w)"
    # A bare "at" is common in prose, so only match it when an obfuscated dot follows.
    at = rf"{bracketed_pattern('at|@')}| @ | at (?=[\w.-]++(?:{dot}))"
    symbols = re.compile(
        rf"(?=[\[({{<p]| [ \[({{<@ad])(?:({at})|({dot})|(\bplus ?(?=\d)))", flags
    )
    return [
        Transducer(
            re.compile(r"[^\x00-\x7f\xc0-\xff]"), lambda m: folding_map.get(m[0], m[0])
        ),
        Transducer(spelled_digits, lambda m: str(DIGIT_NAMES.index(m[1].lower()))),
        Transducer(symbols, lambda m: "@.+"[m.lastindex - 1]),
    ]


def find_spans(text: str, transducers: list[Transducer]) -> list[Span]:
    """Return the PII spans in ``text``, sorted by start, then by kind in ``DETECTORS`` order.

    Matches in the original text are always included. A match found only after normalisation is
    added as ``disguised``, unless a plain match of the same kind already covers it.
    """
    alignments, normalised, spans = [], text, []
    for transducer in transducers:
        alignments.append(AlignedText(normalised, transducer))
        normalised = alignments[-1].text
    for kind, detector in DETECTORS.items():
        plain_spans = list(detector.spans(text))
        spans += [Span(kind, start, end, False) for start, end in plain_spans]
        for start, end in detector.spans(normalised) if normalised != text else ():
            for alignment in reversed(alignments):
                start, end = alignment.source_span(start, end)
            n_preceding = bisect_right(plain_spans, (start, len(text)))
            if not n_preceding or plain_spans[n_preceding - 1][1] < end:
                spans.append(Span(kind, start, end, True))
    return sorted(spans, key=lambda span: span.start)


def detect_personal_data(text: Column | str) -> Column:
    """Return the PII spans (kind, start, end, disguised) found in the full text.

    Offsets are in code points and ``end`` is exclusive. Null and empty texts have no spans. Spans
    of different kinds may overlap.
    """
    transducers = build_transducers()
    return text_udf(
        lambda texts: [find_spans(doc, transducers) for doc in texts], _SPANS_TYPE
    )(text)


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged into one placeholder with the first span's kind. Null text stays
    null. Rows are processed independently, without truncation or deduplication, and all other
    columns pass through. Empty input produces empty output.
    """
    transducers = build_transducers()

    def mask_text(text: str) -> str:
        parts, cursor = [], 0
        for span in find_spans(text, transducers):
            if span.start >= cursor:
                parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
            cursor = max(cursor, span.end)
        return "".join([*parts, text[cursor:]])

    mask_udf = text_udf(lambda texts: [mask_text(text) for text in texts], "string")
    return docs.withColumn("text", when(isnotnull("text"), mask_udf("text")))


def _build_ascii_folding_map() -> dict[str, str]:
    """Map characters to their ASCII equivalents, and invisible characters to the empty string."""
    folding_map = {}
    for character in map(chr, range(0x80, _HOMOGLYPH_CODE_POINT_LIMIT)):
        category = unicodedata.category(character)
        if category == "Nd":
            folding_map[character] = str(unicodedata.digit(character))
        elif category in ("Cf", "Pd"):
            folding_map[character] = "-" if category == "Pd" else ""
        elif (normalised := unicodedata.normalize("NFKC", character)).isascii():
            folding_map[character] = normalised
    return folding_map | HOMOGLYPHS
