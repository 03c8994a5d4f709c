"""Fuzzy-match words to lexicon terms using a Levenshtein automaton intersected with the lexicon's trie.

Each state is the set of trie nodes reachable from the characters read so far, each with its minimum edit distance.
States and transitions are built lazily and cached, so after warm-up a character costs one lookup regardless of lexicon
size, and each step is vectorized across the words of a batch. A large lexicon has too many states to cache, so the
cache is reset between chunks of words whenever it exceeds its memory limit.
"""

import sys
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from skyledger.llm.support.texts import Texts, chunk_ranges

NO_TERM = -1
_UNBUILT = -1
# Memory limit of the state cache, and the per-state overhead excluding positions and transitions.
_TABLE_BYTES, _STATE_BYTES = 2**26, 200
# Each character adds at most one state, so this bounds the number of states added per chunk of words.
_BLOCK_CHARACTERS = 2**16

# Sorted (trie node, edit distance) pairs packed into bytes, and the stem matching the word's prefix, if any.
_State = tuple[bytes, int]


@dataclass(frozen=True)
class TermPattern:
    """A word to match within `max_edits` edits, or a stem to match as an exact prefix."""

    text: str
    max_edits: int = 0
    is_stem: bool = False


class LexiconAutomaton:
    def __init__(self, spellings: Sequence[TermPattern]):
        self._spellings = spellings
        alphabet = sorted(
            {ord(character) for pattern in spellings for character in pattern.text}
        )
        # Symbol 0 represents any character that doesn't occur in a term.
        self._symbols = np.zeros(sys.maxunicode + 1, np.int32)
        self._symbols[alphabet] = np.arange(1, len(alphabet) + 1)
        self._children: list[dict[int, int]] = [{}]
        # Per-node edit budget: the largest `max_edits` of any term in the node's subtree.
        self._budgets = [max((pattern.max_edits for pattern in spellings), default=0)]
        self._word_at: dict[int, int] = {}
        self._stem_at: dict[int, int] = {}
        for term, pattern in enumerate(spellings):
            self._add(term, pattern)
        self._width = len(alphabet) + 1
        self._forget_states()

    def match(self, words: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's closest term index (or `NO_TERM`) and edit distance. Ties go to the earliest term."""
        symbols = self._symbols.take(words.code_points)
        starts = words.char_offsets
        lengths = np.diff(words.char_offsets)
        terms, edits = np.empty((2, len(words)), np.int32)
        for chunk in chunk_ranges(
            lengths, min(_BLOCK_CHARACTERS, _TABLE_BYTES // self._transitions[0].nbytes)
        ):
            if self._held_bytes > _TABLE_BYTES:
                self._forget_states()
            terms[chunk], edits[chunk] = self._walk(
                symbols, starts[chunk], lengths[chunk]
            )
        return terms, edits

    def _forget_states(self) -> None:
        self._held_bytes = 0
        self._states: list[_State] = []
        self._numbers: dict[_State, int] = {}
        self._transitions = np.full((1, self._width), _UNBUILT, np.int32)
        # Per state: the term matched if the word ends there, its edit distance, and whether more input can change them.
        self._outcomes = np.zeros((1, 3), np.int32)
        self._number(self._with_deletions([(0, 0)]), NO_TERM)

    def _walk(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        states = np.zeros(len(lengths), np.int32)
        active, depth = np.flatnonzero(lengths), 0
        while len(active):
            indices = (
                states[active].astype(np.int64) * self._transitions.shape[1]
                + symbols[starts[active] + depth]
            )
            for index in np.unique(
                indices[self._transitions.take(indices) == _UNBUILT]
            ).tolist():
                self._build(*divmod(index, self._transitions.shape[1]))
            states[active] = next_states = self._transitions.take(indices)
            depth += 1
            active = active[
                (self._outcomes[next_states, 2] > 0) & (lengths[active] > depth)
            ]
        return self._outcomes[states, 0], self._outcomes[states, 1]

    def _add(self, term: int, pattern: TermPattern) -> None:
        node = 0
        for symbol in self._symbols[list(map(ord, pattern.text))].tolist():
            node = self._children[node].setdefault(symbol, len(self._children))
            if node == len(self._children):
                self._children.append({})
                self._budgets.append(0)
            self._budgets[node] = max(self._budgets[node], pattern.max_edits)
        (self._stem_at if pattern.is_stem else self._word_at).setdefault(node, term)

    def _build(self, state_id: int, symbol: int) -> None:
        """Build one transition. The symbol is an insertion, or follows a trie edge as a match or a substitution."""
        packed, stem = self._states[state_id]
        positions = np.frombuffer(packed, np.int32).reshape(-1, 2).tolist()
        moves = [(node, edits + 1) for node, edits in positions]
        for node, edits in positions:
            if edits < self._budgets[node]:
                moves.extend(
                    (child, edits + (label != symbol))
                    for label, child in self._children[node].items()
                )
            elif symbol in self._children[node]:
                moves.append((self._children[node][symbol], edits))
        if stem == NO_TERM:
            stem = next(
                (
                    self._stem_at[node]
                    for node, edits in moves
                    if not edits and node in self._stem_at
                ),
                NO_TERM,
            )
        next_state_id = self._number(self._with_deletions(moves), stem)
        self._transitions[state_id, symbol] = next_state_id

    def _with_deletions(self, moves: list[tuple[int, int]]) -> list[tuple[int, int]]:
        min_edits: dict[int, int] = {}
        while moves:
            node, edits = moves.pop()
            if edits < min_edits.get(node, self._budgets[node] + 1):
                min_edits[node] = edits
                if edits < self._budgets[node]:
                    moves.extend(
                        (child, edits + 1) for child in self._children[node].values()
                    )
        return sorted(min_edits.items())

    def _number(self, positions: list[tuple[int, int]], stem: int) -> int:
        state = np.array(positions, np.int32).tobytes(), stem
        state_id = self._numbers.setdefault(state, len(self._states))
        if state_id == len(self._states):
            self._states.append(state)
            self._held_bytes += (
                _STATE_BYTES + len(state[0]) + self._transitions[0].nbytes
            )
            if state_id == len(self._transitions):
                self._transitions = np.vstack(
                    [self._transitions, np.full_like(self._transitions, _UNBUILT)]
                )
                self._outcomes = np.vstack(
                    [self._outcomes, np.zeros_like(self._outcomes)]
                )
            candidates = [
                (edits, self._word_at[node])
                for node, edits in positions
                if node in self._word_at
            ]
            matches = [
                (edits, term)
                for edits, term in candidates
                if edits <= self._spellings[term].max_edits
            ]
            edits, term = min(
                matches + [(0, stem)] * (stem != NO_TERM), default=(0, NO_TERM)
            )
            self._outcomes[state_id] = term, edits, bool(positions)
        return state_id
