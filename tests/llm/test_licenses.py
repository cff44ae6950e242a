"""Test license template matching against word-level regular expressions."""

import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    read_column_by_id,
    documents,
    generate_text,
    write_test_tables,
    with_conflicting_columns,
)
from tillwise.llm.license_templates import TEMPLATES
from tillwise.llm.licenses import scan_licenses
from tillwise.llm.queries import license_labels
from tillwise.llm.token_automata import Automaton, tokenise_texts

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
LICENSE_AUTOMATON = Automaton([markup for _, markup in TEMPLATES])
NESTED_AUTOMATON = Automaton(
    [
        'a <<beginOptional>>b <<beginOptional>>c<<endOptional>><<endOptional>> <<var;name="x";match=".{1,2}">> c',
        '<<var;name="x";match="b|c a">> a <<var;name="y";match=".*">> d d',
    ]
)


def plain_scan(text):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    matches = [
        (start, label)
        for start in range(len(words))
        for phrase, label in PHRASES.items()
        if phrase.startswith(words[start])
        and words[start : start + phrase.count(" ") + 1] == phrase.split()
    ]
    starts = [start for start, _ in matches] or [None]
    return (
        len(words),
        len(matches),
        starts[0],
        starts[-1],
        ",".join(sorted({label for _, label in matches})),
    )


def test_job_finds_all_phrase_occurrences(spark, medium_dir, tmp_path):
    synthetic_texts = [
        "CC BY-NC cc_by_nc\nunder the MIT license",
        "cc by",
        "nc",
        "cc by ncé",
        generate_text(1, 50_000) + " cc by nc",
    ]
    texts = [
        *read_column_by_id(medium_dir, "documents", "text").values(),
        *EDGE_CASE_TEXTS,
        *synthetic_texts,
    ]
    rows = (
        license_labels(
            spark, write_test_tables(tmp_path, documents=documents(spark, texts))
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [tuple(row[1:6]) for row in rows] == list(map(plain_scan, texts))
    for row in rows:
        assert set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        assert 0 < row.score <= 1 if row.labels else row.score == 0
    assert {"gpl-3", "all-rights-reserved"} <= {row.labels for row in rows}


@settings(max_examples=500, deadline=None)
@given(st.lists(st.text("abcd", max_size=9), min_size=1, max_size=3))
def test_automaton_matches_equivalent_regexes(texts):
    patterns = ["a(bc?)?.{1,2}c", "(b|ca)a.*dd"]
    for text, matches in zip(
        texts,
        NESTED_AUTOMATON.search(
            tokenise_texts(pa.array([" ".join(text) for text in texts]))
        ),
    ):
        assert {match.template for match in matches} == {
            n for n in (0, 1) if re.search(patterns[n], text)
        }
        assert all(
            re.fullmatch(patterns[match.template], text[match.start : match.end])
            for match in matches
        )


@pytest.mark.parametrize(
    ("text", "labels"),
    [
        ("under the GNU General Public Licence v3", {"gpl-3"}),
        (
            "under the terms of the GNU Lesser General Public License, version 2.1",
            {"lgpl-2.1"},
        ),
        ("under the GNU General Private License, version 3", set()),
        (
            "This text is made available under a Creative Commons Attribution-ShareAlike 4.0 license",
            {"cc-by-sa"},
        ),
        ("Copyright 2020 Made-Up Ltd. All rights reserved.", {"all-rights-reserved"}),
        ("All rights are reserved.", set()),
    ],
)
def test_only_required_tokens_must_match(text, labels):
    [matches] = LICENSE_AUTOMATON.search(tokenise_texts(pa.array([text])))
    assert {TEMPLATES[match.template][0] for match in matches} == labels


@pytest.mark.parametrize(
    "template",
    [
        "",
        "a <<beginOptional>> b",
        "a <<endOptional>>",
        "a <<what>>",
        "<<beginOptional>>a<<endOptional>>",
    ],
)
def test_rejects_invalid_templates(template):
    with pytest.raises(ValueError):
        Automaton([template])


def test_scores_coverage_and_handles_duplicates_conflicting_columns_and_empty_input(
    spark,
):
    templates = [("own", "free <<beginOptional>>as in<<endOptional>> beer")]
    docs = with_conflicting_columns(
        documents(
            spark, ["Free beer!", "Free beer!", "so free, as in beer"], [None] * 3
        )
    )
    rows = (
        scan_licenses(docs, templates=templates, name="score").orderBy("text").collect()
    )
    assert [tuple(row.score.matches[0]) for row in rows] == [
        ("own", 0, 0, 2, 0.5)
    ] * 2 + [("own", 0, 1, 5, 1.0)]
    assert scan_licenses(documents(spark, [])).collect() == []
