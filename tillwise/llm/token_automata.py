"""Compile templates with optional and replaceable regions into a single word-level automaton.

The markup follows the SPDX matching guidelines, with lengths counted in words:

- ``<<beginOptional>>`` and ``<<endOptional>>`` enclose optional text. They can be nested.
- ``<<var;name="holder";match=".{1,8}">>`` matches any 1 to 8 words; ``.+`` and ``.*`` have no upper limit.
- ``<<var;name="verb";match="licensed|made available">>`` matches one of the listed alternatives.

All other text is mandatory and must match word for word. Case and punctuation are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillwise.llm.words import NOT_ALPHANUMERIC, TokenisedTexts, split_words

_MARKUP = re.compile(r"<<(.*?)>>", re.DOTALL)
_MATCH_RULE = re.compile(r'^var;.*\bmatch="([^"]*)"', re.DOTALL)
_ANY_WORDS = re.compile(r"\.\{(\d+),(\d*)\}")
_SHORTHANDS = {".*": ".{0,}", ".+": ".{1,}"}

# Symbol for out-of-vocabulary words, which appear in no template.
_UNKNOWN_WORD_ID = 0


class Match(NamedTuple):
    """A template match from word ``start`` to ``end`` (exclusive), with ``n_fixed`` words matched literally."""

    template: int
    start: int
    end: int
    n_fixed: int


@dataclass
class _State:
    """An NFA state: its per-word transitions, its wildcard transitions and the templates it accepts."""

    on_word: dict[int, list[int]] = field(default_factory=dict)
    on_any: list[int] = field(default_factory=list)
    accepts: list[int] = field(default_factory=list)


def tokenise_texts(texts: pa.Array) -> TokenisedTexts:
    """Tokenise texts the same way as templates: split on non-alphanumeric ASCII and lowercase ASCII letters."""
    return split_words(texts, NOT_ALPHANUMERIC, lower=True)


class Automaton:
    """An NFA without epsilon transitions. ``lengths`` holds each template's maximum number of literal words."""

    def __init__(self, templates: Sequence[str]) -> None:
        self._symbols = {"": _UNKNOWN_WORD_ID}
        self._states: list[_State] = []
        self.lengths: list[int] = []
        entries = []
        for template_id, template in enumerate(templates):
            reversed_parts = reversed(list(enumerate(_MARKUP.split(template))))
            entry, length = self._region(
                reversed_parts, self._add(_State(accepts=[template_id])), nested=False
            )
            if self._states[entry].accepts or self._states[entry].on_any:
                raise ValueError(
                    f"A template must begin with wording and have some that is mandatory: {template}"
                )
            entries.append(entry)
            self.lengths.append(length)
        self._start = self._either(entries)

    def search(self, words: TokenisedTexts) -> list[list[Match]]:
        """Return each text's matches in order, keeping the one with the most literal words per start and template."""
        vocab_symbols = pc.index_in(
            words.vocabulary, pa.array(self._symbols.keys(), pa.string())
        )
        symbols = vocab_symbols.fill_null(_UNKNOWN_WORD_ID).to_numpy()[words.codes]
        candidate_starts = np.flatnonzero(
            self._can_open()[symbols, np.roll(symbols, -1)]
        )
        offsets = np.searchsorted(candidate_starts, words.bounds)
        return [
            self._run(
                symbols[start:stop], (candidate_starts[first:last] - start).tolist()
            )
            for start, stop, first, last in zip(
                words.bounds, words.bounds[1:], offsets, offsets[1:]
            )
        ]

    def _can_open(self) -> np.ndarray:
        """Build a lookup table of the symbol bigrams that can start a match, so the NFA can skip most positions."""
        table = np.zeros((len(self._symbols), len(self._symbols)), bool)
        for symbol, targets in self._states[self._start].on_word.items():
            for state in (self._states[target] for target in targets):
                table[
                    symbol,
                    (
                        slice(None)
                        if state.on_any or state.accepts
                        else list(state.on_word)
                    ),
                ] = True
        return table

    def _run(self, symbols: np.ndarray, candidate_starts: list[int]) -> list[Match]:
        """Simulate the NFA in one pass. When two paths reach the same state, keep the one that started later."""
        best_matches: dict[tuple[int, int], Match] = {}
        paths: dict[int, tuple[int, int]] = {}
        for candidate_start, next_start in zip(
            candidate_starts, [*candidate_starts[1:], len(symbols)]
        ):
            paths[self._start] = (candidate_start, 0)
            for position in range(candidate_start, next_start):
                paths = self._step(paths, int(symbols[position]))
                if not paths:
                    break
                for state_id, (start, n_fixed) in paths.items():
                    for template in self._states[state_id].accepts:
                        if (start, template) not in best_matches or best_matches[
                            start, template
                        ].n_fixed < n_fixed:
                            best_matches[start, template] = Match(
                                template, start, position + 1, n_fixed
                            )
        return [best_matches[key] for key in sorted(best_matches)]

    def _step(
        self, paths: dict[int, tuple[int, int]], symbol: int
    ) -> dict[int, tuple[int, int]]:
        next_paths: dict[int, tuple[int, int]] = {}
        for state_id, (start, n_fixed) in paths.items():
            state = self._states[state_id]
            for targets, increment in (
                (state.on_word.get(symbol, ()), 1),
                (state.on_any, 0),
            ):
                for target in targets:
                    next_paths[target] = max(
                        next_paths.get(target, (-1, 0)), (start, n_fixed + increment)
                    )
        return next_paths

    def _region(
        self, reversed_parts: Iterator[tuple[int, str]], next_state: int, nested: bool
    ) -> tuple[int, int]:
        """Compile a region in reverse and return its entry state and maximum number of literal words."""
        length = 0
        for index, part in reversed_parts:
            if index % 2 == 0:
                next_state, part_length = self._wording(part, next_state)
            elif part == "endOptional":
                entry, part_length = self._region(
                    reversed_parts, next_state, nested=True
                )
                next_state = self._either([entry, next_state])
            elif part == "beginOptional" and nested:
                return next_state, length
            elif rule := _MATCH_RULE.match(part):
                next_state, part_length = self._replaceable(
                    _SHORTHANDS.get(rule[1], rule[1]), next_state
                )
            else:
                raise ValueError(f"Unknown or unbalanced markup: <<{part}>>")
            length += part_length
        if nested:
            raise ValueError("Unknown or unbalanced markup: <<endOptional>>")
        return next_state, length

    def _wording(self, text: str, next_state: int) -> tuple[int, int]:
        words = tokenise_texts(pa.array([text]))
        for word in reversed(words.vocabulary.take(words.codes).to_pylist()):
            next_state = self._add(
                _State(
                    {self._symbols.setdefault(word, len(self._symbols)): [next_state]}
                )
            )
        return next_state, len(words.codes)

    def _replaceable(self, rule: str, next_state: int) -> tuple[int, int]:
        quantifier = _ANY_WORDS.fullmatch(rule)
        if not quantifier:
            entries, lengths = zip(
                *[
                    self._wording(alternative, next_state)
                    for alternative in rule.split("|")
                ]
            )
            return self._either(entries), max(lengths)
        min_words, entry = int(quantifier[1]), next_state
        for _ in range(int(quantifier[2]) - min_words if quantifier[2] else 1):
            successor = entry
            entry = self._either([next_state])
            self._states[entry].on_any.append(successor if quantifier[2] else entry)
        for _ in range(min_words):
            entry = self._add(_State(on_any=[entry]))
        return entry, 0

    def _either(self, entries: Sequence[int]) -> int:
        union = _State()
        for state in (self._states[entry] for entry in entries):
            for symbol, targets in state.on_word.items():
                union.on_word[symbol] = sorted(
                    {*union.on_word.get(symbol, ()), *targets}
                )
            union.on_any = sorted({*union.on_any, *state.on_any})
            union.accepts = sorted({*union.accepts, *state.accepts})
        return self._add(union)

    def _add(self, state: _State) -> int:
        self._states.append(state)
        return len(self._states) - 1
