"""Re-Pair grammar compression of token ids (Larsson and Moffat, 1999).

The classic algorithm replaces one pair at a time. Here each pass replaces all pairs that are about
as frequent as the most frequent one, which takes a few array operations per token.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd

from cartwheel.llm.arrays import lengths_to_offsets

# A rule costs four symbols to store and saves one per occurrence.
_MIN_PAIR_COUNT = 5
_FREQUENCY_SPREAD = 16
_SLOT_BITS = 20
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Grammar:
    """A grammar-compressed token sequence.

    Symbols below `terminals` are token ids. Symbol terminals + i expands to the pair in rules[i].
    """

    terminals: int
    rules: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    def decode(self, start: int = 0, end: int | None = None) -> np.ndarray:
        """Decode the token ids in [start, end), expanding only symbols that overlap the range."""
        lengths, offsets = self._spans, self._bounds
        end = offsets[-1] if end is None else end
        first = np.searchsorted(offsets, start, "right") - 1
        last = np.searchsorted(offsets, end)

        token_ids = np.empty(offsets[last] - offsets[first], np.uint32)
        symbols = self.sequence[first:last]
        positions = offsets[first:last] - offsets[first]
        while len(symbols):
            # Each nonterminal is overwritten by its left child in the next iteration.
            token_ids[positions] = symbols
            to_expand = np.flatnonzero(symbols >= self.terminals)
            left, right = self.rules.take(symbols[to_expand] - self.terminals, axis=0).T
            symbols = np.concatenate([left, right])
            positions = np.concatenate(
                [positions[to_expand], positions[to_expand] + lengths[left]]
            )
        return token_ids[start - offsets[first] : end - offsets[first]]

    @cached_property
    def _spans(self) -> np.ndarray:
        return np.concatenate([np.ones(self.terminals, np.int64), self.lengths])

    @cached_property
    def _bounds(self) -> np.ndarray:
        return lengths_to_offsets(self._spans[self.sequence])


def compress(token_ids: np.ndarray, num_terminals: int) -> Grammar:
    """Replace frequent pairs with new symbols until no further rule would save space."""
    seq = _LinkedSequence(token_ids)
    lengths = np.ones(num_terminals, np.uint32)
    rules = np.empty(0, "<u8")

    min_count = len(token_ids)
    while seq.length > 1:
        positions, pairs = seq.open_pairs()
        is_full_scan = len(positions) == seq.length - 1

        # A slot's count is an upper bound for its pairs, so a collision only costs an exact count.
        bits = min(len(pairs).bit_length() + 1, _SLOT_BITS)
        slots = _hash_to_slots(pairs, bits)
        slot_counts = np.bincount(slots, minlength=1 << bits)
        min_count = max(
            min(min_count, slot_counts.max()) // _FREQUENCY_SPREAD, _MIN_PAIR_COUNT
        )
        is_candidate = slot_counts >= min_count
        is_candidate[_hash_to_slots(rules, bits)] = True
        seq.is_open[positions] = (
            (slot_counts >= _MIN_PAIR_COUNT).take(slots)
            if min_count > _MIN_PAIR_COUNT
            else False
        )
        candidates = np.flatnonzero(is_candidate.take(slots))
        positions = positions.take(candidates)
        codes, unique_pairs = pd.factorize(
            pairs.take(candidates), size_hint=len(rules) + 1
        )
        pair_counts = np.bincount(codes)
        seq.is_open[positions] = (pair_counts >= _MIN_PAIR_COUNT).take(codes)

        proposed, rule_ids = _propose_rules(rules, unique_pairs, pair_counts, min_count)
        positions, rule_ids = _select_replacements(seq, positions, rule_ids.take(codes))

        # Recount pairs that lost occurrences to overlaps. Runs overlap themselves, so are exempt.
        children = proposed.view("<u4").reshape(-1, 2)
        num_old = len(rules)
        is_rule = np.bincount(rule_ids, minlength=len(proposed)) >= _MIN_PAIR_COUNT
        is_rule |= children[:, 0] == children[:, 1]
        is_rule[:num_old] = True
        rules = proposed[is_rule]
        lengths = np.append(
            lengths,
            lengths[children[num_old:][is_rule[num_old:]]].sum(1, dtype=np.uint32),
        )
        accepted = np.flatnonzero(is_rule.take(rule_ids))
        if len(accepted):
            symbols = (num_terminals + lengths_to_offsets(is_rule)).astype("<u4")
            seq.replace(positions.take(accepted), symbols.take(rule_ids.take(accepted)))
        elif min_count == _MIN_PAIR_COUNT:
            if is_full_scan:
                break
            # Only a full scan finds pairs whose occurrences were created in different passes.
            seq = _LinkedSequence(seq.sequence())
    return Grammar(
        num_terminals,
        rules.view("<u4").reshape(-1, 2),
        lengths[num_terminals:],
        seq.sequence(),
    )


class _LinkedSequence:
    """A symbol sequence stored as a doubly linked list.

    The cost of a pass depends on the positions it reads and updates, not on the sequence length.
    A pass reads only open positions: those whose pair was frequent or has just changed.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self.length = len(symbols)
        self.is_open = np.ones(self.length + 1, bool)
        # A sentinel after the last symbol, also reachable at index -1, makes the list circular.
        self.after, self._before = np.arange(1, self.length + 1), np.arange(
            -1, self.length
        )
        self._symbols, self._is_left = symbols.astype("<u4"), np.ones(self.length, bool)

    def open_pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the open positions, ascending, and the pair starting at each, packed as uint64."""
        self.is_open[[self._before[-1], -1]] = False
        positions = np.flatnonzero(self.is_open)
        pairs = np.empty((len(positions), 2), "<u4")
        if len(positions) == len(self._symbols) - 1:
            pairs[:, 0], pairs[:, 1] = self._symbols[:-1], self._symbols[1:]
        else:
            pairs[:, 0] = self._symbols.take(positions)
            pairs[:, 1] = self._symbols.take(self.after.take(positions))
        return positions, pairs.view("<u8").ravel()

    def replace(self, positions: np.ndarray, symbols: np.ndarray) -> None:
        """Replace the pair at each position with a single symbol. The pairs must not overlap."""
        removed = self.after.take(positions)
        successors = self.after.take(removed)
        self._symbols[positions], self.after[positions] = symbols, successors
        self._before[successors] = positions
        self._is_left[removed] = self.is_open[removed] = False
        self.is_open[positions] = self.is_open[self._before.take(positions)] = True
        self.length -= len(positions)

    def sequence(self) -> np.ndarray:
        return self._symbols.take(np.flatnonzero(self._is_left))


def _hash_to_slots(pairs: np.ndarray, bits: int) -> np.ndarray:
    slots = pairs * _HASH_MULTIPLIER
    slots >>= 64 - bits
    return slots.view(np.int64)


def _propose_rules(
    rules: np.ndarray, pairs: np.ndarray, pair_counts: np.ndarray, min_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Extend the rules with new pairs that occur at least `min_count` times.

    Returns the extended rules and each pair's rule id, or -1 if it has none. New pairs are sorted
    by descending frequency, with ties broken by hash. Breaking ties by token id would replace only
    one pair per pass in a run of ascending ids.
    """
    rule_ids = pd.Index(rules).get_indexer(pairs)
    new_idx = np.flatnonzero((rule_ids < 0) & (pair_counts >= min_count))
    sort_keys = _hash_to_slots(pairs[new_idx], _SLOT_BITS) - (
        pair_counts[new_idx] << _SLOT_BITS
    )
    new_idx = new_idx[np.argsort(sort_keys, kind="stable")]
    rule_ids[new_idx] = len(rules) + np.arange(len(new_idx))
    return np.append(rules, pairs[new_idx]), rule_ids


def _select_replacements(
    seq: _LinkedSequence, positions: np.ndarray, rule_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions to replace and their rule ids, preferring the older rule on overlap."""
    is_selected = rule_ids >= 0
    is_adjacent = seq.after.take(positions[:-1]) == positions[1:]
    overlaps = np.flatnonzero(is_adjacent & is_selected[:-1] & is_selected[1:])
    # In a run of one symbol all pairs have the same rule, so select every other pair.
    keep_left = rule_ids.take(overlaps) + (overlaps & 1) <= rule_ids[1:].take(overlaps)
    is_selected[overlaps + keep_left] = False
    selected = np.flatnonzero(is_selected)
    return positions.take(selected), rule_ids.take(selected)
