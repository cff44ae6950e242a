"""Byte-pair encoding of many words in a single trie traversal, so that shared prefixes are encoded once.

Removing the last token of an encoding gives the encoding of the remaining prefix. It is therefore enough to store
the last token of each prefix, which is computed from those of the shorter prefixes on the path from the root.

Tokens are numbered by rank: the 256 bytes, their end-of-word variants, and then one token per merge, in merge order.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

N_BYTES = 256
N_SYMBOLS = 2 * N_BYTES

# A trie node maps the next byte to a child node, or directly to the word if only one has that prefix. A word's last
# byte uses a separate key, so words always end at leaves.
Trie = dict[int, "Trie | bytes"]


class MergeTable(NamedTuple):
    """Per-token lookups: length, right child (-1 for base symbols), and a map from left neighbour to merged token."""

    lengths: list[int]
    rights: list[int]
    results: list[dict[int, int]]

    @classmethod
    def of(cls, pairs: Sequence[tuple[int, int]]) -> MergeTable:
        """Build the table from merges in rank order. Both inputs of a merge must have a lower rank than its result."""
        merges = cls(
            [1] * N_SYMBOLS,
            [-1] * N_SYMBOLS,
            [{} for _ in range(N_SYMBOLS + len(pairs))],
        )
        for token, (left, right) in enumerate(pairs, N_SYMBOLS):
            merges.lengths.append(merges.lengths[left] + merges.lengths[right])
            merges.rights.append(right)
            merges.results[right][left] = token
        return merges


def encode_words(
    words: Iterable[bytes], merges: MergeTable, marks_ends: bool
) -> Iterator[tuple[bytes, list[int]]]:
    """Yield distinct, non-empty words with their tokens. With ``marks_ends``, last bytes use end-of-word symbols."""
    last_tokens = [-1]
    stack = [(0, *edge) for edge in _build_trie(words).items()]
    while stack:
        depth, byte, child = stack.pop()
        del last_tokens[depth + 1 :]
        if isinstance(child, dict):
            _extend_prefix_tokens(last_tokens, (byte,), merges)
            stack += [(depth + 1, *edge) for edge in child.items()]
        else:
            _extend_prefix_tokens(
                last_tokens,
                (*child[depth:-1], child[-1] + N_BYTES * marks_ends),
                merges,
            )
            yield child, _backtrack_tokens(last_tokens, merges.lengths)


def _build_trie(words: Iterable[bytes]) -> Trie:
    root: Trie = {}
    for word in words:
        node, last_index = root, len(word) - 1
        for depth, byte in enumerate(word):
            child = node.setdefault(
                byte if depth < last_index else byte + N_BYTES, word
            )
            if child is word:
                break
            if isinstance(child, bytes):
                child = node[byte] = {
                    child[depth + 1] + N_BYTES * (depth + 2 == len(child)): child
                }
            node = child
    return root


def _extend_prefix_tokens(
    last_tokens: list[int], symbols: Iterable[int], merges: MergeTable
) -> None:
    """Extend the prefix one symbol at a time, appending the last token of each new prefix.

    Every token on the right spine of the left neighbour's merge tree is a merge candidate. The new token merges with
    the lowest-ranked candidate for which that merge precedes the candidate's merge into its parent, then repeats.
    """
    lengths, right_children, merge_results = merges
    no_merge = len(lengths)
    for merged in symbols:
        while merged != no_merge:
            token = merged
            merged = no_merge
            rank_limit = no_merge
            merges_by_left = merge_results[token]
            neighbour = last_tokens[-lengths[token]]
            while neighbour >= 0:
                if (
                    neighbour in merges_by_left
                    and merges_by_left[neighbour] < rank_limit
                ):
                    merged = merges_by_left[neighbour]
                neighbour, rank_limit = right_children[neighbour], neighbour
        last_tokens.append(token)


def _backtrack_tokens(last_tokens: list[int], lengths: list[int]) -> list[int]:
    tokens, depth = [], len(last_tokens) - 1
    while depth:
        tokens.append(token := last_tokens[depth])
        depth -= lengths[token]
    return tokens[::-1]
