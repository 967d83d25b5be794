"""Tests for fuzzy lexicon matching and toxicity scoring. All abusive examples are synthetic."""

import random

import pytest

from starkiln.llm.lexicon import NO_MATCH, LexiconAutomaton, allowed_edits
from starkiln.llm.queries import toxicity_scores
from starkiln.llm.toxicity import ToxicityModel, drop_toxic, fit_toxicity
from starkiln.llm.words import TokenizedTexts, is_alphanumeric
from tests.builders import create_dataframe
from tests.llm.corpora import (
    DOCS_SCHEMA,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.held_out import assert_generalises

LABELS_SCHEMA = "doc_id bigint, toxic int"


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (target_char != source_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def test_automaton_matches_reference_edit_distance():
    rng = random.Random(0)

    def generate_word(min_length: int, max_length: int) -> str:
        return "".join(rng.choices("abñ", k=rng.randint(min_length, max_length)))

    terms = {generate_word(3, 11) for _ in range(25)}
    stems = {generate_word(5, 5) for _ in range(3)}
    words = [generate_word(1, 13).replace("bbb", "bxb") for _ in range(2500)]

    def compute_expected_edits(word: str) -> int:
        distances = [
            d
            for term in terms
            if (d := edit_distance(word, term)) <= allowed_edits(term)
        ]
        return 0 if word.startswith(tuple(stems)) else min(distances, default=NO_MATCH)

    actual = (
        LexiconAutomaton(terms, stems)
        .edits(TokenizedTexts(words, is_alphanumeric))
        .tolist()
    )
    assert actual == [compute_expected_edits(word) for word in words] and set(
        actual
    ) == {NO_MATCH, 0, 1, 2}


@pytest.mark.parametrize(
    ("text", "is_toxic"),
    [
        ("You idiot.", True),
        ("what a STUPID, pathetic take", True),
        ("you 1d10t", True),
        ("you are a st*pid wortless moorn", True),
        ('"Fine" is all, you idiot, and "bye".', True),
        ('The post said "you are a stupid idiot" and was removed.', False),
        ("The term “moron” is an insult.", False),
        ("> you stupid idiot\nPlease keep it civil.", False),
        ("A scan of your closet.", False),
        ("Lower and lower and lower.", False),
    ],
)
def test_flags_misspelled_abuse_but_not_quoted_abuse(text, is_toxic):
    prev_score, score, next_score = ToxicityModel().probabilities(
        ['you said "', text, 'you "']
    )
    assert (score >= 0.5) == is_toxic and prev_score == next_score < 0.5


def test_learns_terms_and_stems_from_labels_ignoring_duplicates(spark):
    suffixes = ["", "ing", "er", "ish", "s"]
    toxic_texts = [
        f"{generate_text(n, 60)} glorp zibble{suffixes[n % 5]} glorp" for n in range(20)
    ]
    clean_texts = [f"{generate_text(n, 60)} closer" for n in range(100, 300)]
    texts = [*toxic_texts, *[toxic_texts[0]] * 30, *clean_texts]
    labels_df = create_dataframe(
        spark, LABELS_SCHEMA, [(n, int(n < 50)) for n in range(len(texts))]
    )
    model = fit_toxicity(
        with_conflicting_columns(documents(spark, texts)), labels_df, ["Loser"]
    )
    assert model.terms == {"loser", "glorp"} and "zibble" in model.stems
    assert model.harmless == {"closer"}
    unseen_texts = [
        "glorrp zibbled glorp",
        "closer and closer and closer",
        generate_text(0, 60),
    ]
    assert list(model.probabilities(unseen_texts) >= 0.5) == [True, False, False]


def test_handles_null_empty_long_and_duplicate_rows_without_usable_labels(spark):
    edge_case_rows = [
        (None, None),
        (1, ""),
        *[(2, "kind words")] * 2,
        (3, f"{generate_text(3, 100_000)} you idiot"),
    ]
    docs = with_conflicting_columns(
        create_dataframe(spark, DOCS_SCHEMA, [*edge_case_rows, (4, "i" * 1_000_000)])
    )
    model = fit_toxicity(
        docs,
        create_dataframe(spark, LABELS_SCHEMA, [(None, 1), (1, None), (2, 0), (2, 0)]),
    )
    retained_rows = drop_toxic(docs, model).collect()
    assert [row.doc_id for row in retained_rows] == [None, 1, 2, 2, 4]
    assert_conflicting_columns_preserved(retained_rows)
    assert drop_toxic(docs.limit(0), model).collect() == []


def test_held_out_accuracy(spark, data_dir, tmp_path):
    assert_generalises(spark, toxicity_scores, "toxic", (5, 0), data_dir, tmp_path)
