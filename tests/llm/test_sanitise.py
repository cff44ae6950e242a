"""Test sanitisation against reference regexes and hand-computed counts. All PII is synthetic."""

import math
import random
import re
from collections import defaultdict
from hashlib import sha256

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    read_column_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tillwise.llm.identifiers import PII_KINDS, PII_PREFILTER_PATTERN, find_identifiers
from tillwise.llm.queries import personal_data
from tillwise.llm.sanitise import sanitise

CARD_NUMBER = "4111 1111 1111 1111"
PII_FRAGMENTS = [
    *"@.+- (é_a1",
    "a.b",
    "@x.y",
    "255",
    "256.",
    "1.2.",
    "0001.",
    "+4912345",
    CARD_NUMBER,
]


def find_reference_spans(text):
    def extract_digits(value):
        return [int(char) for char in value if char.isdigit()]

    def passes_luhn(digits):
        return (
            sum(digits[-1::-2])
            + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
        ) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda s: max(map(int, s.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda s: 16 <= len(extract_digits(s)) <= 19
            and passes_luhn(extract_digits(s)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda s: 8 <= len(extract_digits(s)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@settings(max_examples=1_500, deadline=None)
@given(st.lists(st.sampled_from(PII_FRAGMENTS), max_size=14))
def test_identifiers_match_reference_regexes(fragments):
    text = "".join(fragments)
    spans = [mention[:3] for mention in find_identifiers(text)]
    assert spans == find_reference_spans(text)
    assert not spans or re.search(PII_PREFILTER_PATTERN, text)


def test_long_character_runs_are_scanned_in_linear_time():
    text = (
        "a" * 10**6
        + " "
        + "7" * 10**6
        + ".1.1.1 "
        + "@a" * 10**5
        + " "
        + "0" * 10**4
        + "9.0.0.1"
    )
    assert [(mention.kind, mention.value) for mention in find_identifiers(text)] == [
        ("ip", "9.0.0.1")
    ]


def test_job_reports_all_identifiers_and_no_spans_for_clean_documents(
    spark, medium_dir
):
    texts = read_column_by_id(medium_dir, "documents", "text")
    rows = personal_data(spark, medium_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        spans = find_reference_spans(texts[row.doc_id])
        serialised_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row.base_sha256 == sha256(serialised_spans.encode()).hexdigest()
        assert [row[f"n_{kind}"] for kind in PII_KINDS] == [
            sum(span[0] == kind for span in spans) for kind in PII_KINDS
        ]
        assert row.spans.startswith(serialised_spans) and bool(row.spans) == bool(spans)
    assert any("term:" in row.spans for row in rows)


def test_quasi_identifiers_are_generalised_or_redacted(spark, no_broadcast):
    # The email and the illness each occur in 2 of 16 documents (3 bits), so the disclosure threshold is 2.7 bits.
    # "write" occurs in 3 documents and discloses 2.2 bits. "kow*" and "[town]" also match other documents; "zyx*" doesn't.
    texts = [
        "Write to “Kowalczyk” in Oakvale, ann@example.org, zyxel",
        "🙂 write to KOWALCZYK in oakvale: Ann@example.org zyxel once",
        "takes quinorex for Dropsy",
        "dropsy needs quinorex",
        "write to Kowalski in Elmford",
        *[f"to in {generate_text(seed, 5)}" for seed in range(11)],
    ]
    result_df = sanitise(
        documents(spark, texts),
        protected=["dropsy"],
        classes={"Oakvale": "town", "Elmford": "town"},
    )
    rows = result_df.orderBy("doc_id").collect()
    assert [row.sanitised for row in rows] == [
        "Write to “kow*” in [town], [email], [removed]",
        "🙂 write to kow* in [town]: [email] [removed] once",
        "takes [removed] for [protected]",
        "[protected] needs [removed]",
        *texts[4:],
    ]
    assert [tuple(span) for span in rows[1].spans[:2]] == [
        ("email", 33, 48, "[email]"),
        ("term", 11, 20, "kow*"),
    ]


def test_terms_are_redacted_regardless_of_distance_from_entity(spark):
    # Synthetic data. The surname is far from the email address, then adjacent to it, then only a substring of it.
    filler = generate_text(1, 100)
    pii_texts = [
        f"Okonkwo {filler} okonkwo@example.org",
        f"{filler} Okonkwo okonkwo@example.org",
        "okonkwo@example.org",
    ]
    rows = (
        sanitise(documents(spark, [*pii_texts, *[filler] * 21]))
        .orderBy("doc_id")
        .collect()
    )
    expected = [
        f"[removed] {filler} [email]",
        f"{filler} [removed] [email]",
        "[email]",
        *[filler] * 21,
    ]
    assert [row.sanitised for row in rows] == expected


def test_entity_in_single_document_is_scored(spark):
    # Synthetic data. The email address carries 6.6 bits, of which the surname discloses 6.1 and "write" 1.6.
    texts = [
        "write to Okonkwo at ann@example.org",
        *["write to us", "at home", "to and at"] * 33,
    ]
    rows = sanitise(documents(spark, texts)).orderBy("doc_id").collect()
    assert [row.sanitised for row in rows] == [
        "write to [removed] at [email]",
        *texts[1:],
    ]


def test_flagged_terms_match_brute_force_scoring(spark):
    # Synthetic data: Zipf-distributed words, and email addresses that occur in one or more documents.
    rng = random.Random(1)
    words = generate_text(1, 400).split()
    terms = [
        rng.choices(words, [1 / rank for rank in range(1, 401)], k=12)
        for _ in range(200)
    ]
    entities = [
        [f"u{rng.randrange(90)}@example.org" for _ in range(doc_id % 3)]
        for doc_id in range(200)
    ]
    postings = defaultdict(set)
    for doc_id in range(200):
        terms[doc_id] += [
            f"owner{entity.split('@')[0]}"
            for entity in entities[doc_id]
            if rng.random() < 0.8
        ]
        for token in terms[doc_id] + entities[doc_id]:
            postings[token].add(doc_id)

    def discloses(term, entity):
        prior = len(postings[entity]) / 200
        posterior = (len(postings[term] & postings[entity]) + prior / 2) / (
            len(postings[term]) + 1 / 2
        )
        return math.log(posterior / prior) > -0.9 * math.log(prior)

    expected = [
        [t for t in tokens if any(discloses(t, e) for e in emails)]
        for tokens, emails in zip(terms, entities)
    ]
    texts = [" ".join(tokens + emails) for tokens, emails in zip(terms, entities)]
    rows = sanitise(documents(spark, texts)).orderBy("doc_id").collect()
    assert [
        [row.text[span.start : span.end] for span in row.spans if span.kind == "term"]
        for row in rows
    ] == expected
    assert any(expected)


def test_handles_edge_case_rows_overlapping_spans_and_conflicting_columns(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "10.0.0.1@example.org",
        CARD_NUMBER,
        CARD_NUMBER,
        generate_text(1, 30_000) + " +1 (555) 010-9999",
    ]
    ids = [*range(len(EDGE_CASE_TEXTS)), None, 50, 50, 60]
    rows = sanitise(with_conflicting_columns(documents(spark, texts, ids))).collect()
    expected = [
        *[text or "" for text in EDGE_CASE_TEXTS],
        "[email]",
        "[card]",
        "[card]",
        generate_text(1, 30_000) + " [phone]",
    ]
    assert sorted((row.sanitised, row.doc_id) for row in rows) == sorted(
        zip(expected, ids)
    )
    assert {(row.doc, row.row) for row in rows} == {("my doc", "my row")}
    assert [span.kind for row in rows if row.doc_id is None for span in row.spans] == [
        "email",
        "ip",
    ]


def test_empty_input_returns_no_rows(spark):
    assert sanitise(documents(spark, [])).collect() == []
