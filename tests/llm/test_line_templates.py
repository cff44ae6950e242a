"""Test line template mining against a dictionary-based reference parse tree."""

import math
import re
from collections import Counter, defaultdict

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    read_column_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal
from tillwise.llm.line_templates import drop_recurring_lines
from tillwise.llm.queries import texts_without_boilerplate


def masked(line):
    tokens = line.encode().split()
    masked_tokens = tuple(
        None if re.search(b"[0-9]", token) else token for token in tokens
    )
    return masked_tokens if any(masked_tokens) else tuple(tokens)


def brute_force_line_dedup(texts, min_documents):
    leaves = defaultdict(set)
    templates = {}
    doc_ids_by_template = defaultdict(set)
    lines_by_doc = {
        doc_id: list(map(masked, text.split("\n"))) for doc_id, text in texts.items()
    }
    for line in {line for doc_lines in lines_by_doc.values() for line in doc_lines}:
        leaves[len(line), line[:2]].add(line)
    for leaf in leaves.values():
        support = Counter(field for line in leaf for field in enumerate(line))
        for line in leaf:
            sorted_support = sorted(
                (support[field] for field in enumerate(line[2:], 2)), reverse=True
            )
            median_support = (
                sorted_support[math.ceil(len(sorted_support) / 2) - 1]
                if sorted_support
                else 0
            )
            templates[line] = tuple(
                field if 2 * support[field] >= median_support else "*"
                for field in enumerate(line)
            )
    for doc_id, doc_lines in lines_by_doc.items():
        for line in filter(None, doc_lines):
            doc_ids_by_template[templates[line]].add(doc_id)
    seen = set()
    for doc_id, text in sorted(texts.items()):
        dropped = []
        for line_no, line in enumerate(lines_by_doc[doc_id]):
            is_duplicate_passage = len(line) > 50 and templates[line] in seen
            if len(doc_ids_by_template[templates[line]]) >= (
                2 if is_duplicate_passage else min_documents
            ):
                dropped.append(line_no)
            seen.add(templates[line])
        yield doc_id, "\n".join(
            line
            for line_no, line in enumerate(text.split("\n"))
            if line_no not in dropped
        ), dropped


def test_job_matches_brute_force_reference(spark, medium_dir):
    expected = list(
        brute_force_line_dedup(read_column_by_id(medium_dir, "documents", "text"), 5)
    )
    assert 0 < sum(bool(dropped) for _, _, dropped in expected) < len(expected)
    assert_rows_equal(texts_without_boilerplate(spark, medium_dir), expected)


@pytest.mark.parametrize(
    "leaf_tokens", [10**6, 20], ids=["leaves in tasks", "leaves by shuffle"]
)
def test_masks_variable_fields_and_keeps_prose_in_same_leaf(
    spark, leaf_tokens, no_broadcast
):
    bodies = [
        f"Posted by {generate_text(n, 5)}\n\n{n} {n + 1}\n"
        + ("twice here" if n < 2 else generate_text(n, 2))
        for n in range(12)
    ]
    texts = [
        f"Posted by {generate_text(n, 1)} on May {n} \tearly\n{body}\nPage {n}"
        for n, body in enumerate(bodies)
    ]
    result = drop_recurring_lines(
        documents(spark, texts), min_documents=3, leaf_tokens=leaf_tokens
    )
    assert_rows_equal(
        result.select("text", "dropped_lines"), [(body, [0, 5]) for body in bodies]
    )


@pytest.mark.parametrize(
    "n_lines", [170_000, 1_000_000], ids=["leaf in a task", "leaf by shuffle"]
)
def test_finds_rare_templates_in_large_leaf(spark, n_lines):
    # Synthetic log data: all lines share a leaf, and 20 templates have 8 lines each.
    digits_to_letters = str.maketrans("0123456789", "abcdefghij")

    def make_log_line(*fields):
        return "2024-05-01 10:00 " + " ".join(map(str, fields)).translate(
            digits_to_letters
        )

    rare_lines = [
        make_log_line(f"job{n // 8}", f"run{n // 8}", f"by{n // 8}", f"user{n}")
        for n in range(160)
    ]
    filler_texts = [
        "\n".join(make_log_line(n, n, n, n) for n in range(start, n_lines, 500))
        for start in range(500)
    ]
    result = drop_recurring_lines(
        documents(spark, [*rare_lines, *filler_texts])
    ).filter("size(dropped_lines) > 0")
    assert_rows_equal(
        result.select("doc_id", "dropped_lines"),
        [(doc_id, [0]) for doc_id in range(160)],
    )


def test_keeps_first_occurrence_of_long_line_shared_by_few_documents(
    spark, no_broadcast
):
    passage = generate_text(1, 51)
    short_line = generate_text(2, 50)
    single_doc_line = generate_text(3, 60)
    frequent_line = generate_text(4, 60)
    texts = [
        f"{short_line}\n{passage}",
        f"{passage}\n{short_line}\n{passage}",
        f"{single_doc_line}\n{single_doc_line}",
        *[frequent_line] * 5,
    ]
    rows = drop_recurring_lines(documents(spark, texts)).orderBy("doc_id").collect()
    assert [row.text for row in rows] == [texts[0], short_line, texts[2], *[""] * 5]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "own\n" * 20_000,
        "same row",
        "same row",
        "shared",
        "shared\r\nrest",
    ]
    docs = with_conflicting_columns(documents(spark, texts, [None] * len(texts)))
    result = drop_recurring_lines(docs, min_documents=2)
    assert result.columns == [*docs.columns, "dropped_lines"]
    assert_rows_equal(
        result.select("text", "numbers"),
        [(text or "", "my numbers") for text in [*texts[:-2], "", "rest"]],
    )


@pytest.mark.parametrize("texts", [[], [None]], ids=["no rows", "no lines"])
def test_handles_empty_input(spark, texts):
    assert [
        row.text for row in drop_recurring_lines(documents(spark, texts)).collect()
    ] == [""] * len(texts)
