"""Fuzzy matching of words against a lexicon.

Intersecting a Levenshtein automaton with the lexicon trie gives an NFA whose states are
(trie node, edit count) pairs. The active set depends only on the characters read, so a DFA is built
lazily by subset construction, with its transitions cached in a table. All words in a batch advance
through the table in vectorized steps, and most are rejected within a few characters.
"""

from collections.abc import Collection

import numpy as np

from starkiln.llm.words import TokenizedTexts

NO_MATCH = -1

# Digits and symbols that can replace letters without counting as an edit.
LEETSPEAK_TRANSLATION = str.maketrans("013457@$", "oieastas")

_DEAD, _START, _UNKNOWN = 0, 1, -1


def allowed_edits(term: str) -> int:
    """Return the maximum edit distance for a term. Short terms get 0 to avoid false positives."""
    return 0 if len(term) < 5 else 1 if len(term) < 9 else 2


class _TrieNode:
    """Trie node. ``budget`` is its subtree's highest edit limit; ``accepts`` is its own term's."""

    def __init__(self):
        self.children: dict[int, _TrieNode] = {}
        self.budget = 0
        self.accepts = NO_MATCH
        self.is_stem = False


class LexiconAutomaton:
    """Accepts the ``terms`` within their allowed edits, and any word that starts with a stem."""

    def __init__(self, terms: Collection[str], stems: Collection[str] = ()):
        alphabet = sorted(
            set("".join([*terms, *stems]).translate(LEETSPEAK_TRANSLATION))
        )
        self._symbols = np.zeros(max([*map(ord, alphabet), 127]) + 2, np.int32)
        self._symbols[[ord(char) for char in alphabet]] = range(1, len(alphabet) + 1)
        self._symbols[list(LEETSPEAK_TRANSLATION)] = self._symbols[
            list(LEETSPEAK_TRANSLATION.values())
        ]

        self._root = _TrieNode()
        for term in terms:
            self._insert(term, allowed_edits(term))
        for stem in stems:
            self._insert(stem, 0).is_stem = True

        self._states: list[dict[_TrieNode, int]] = []
        self._numbers: dict[frozenset, int] = {}
        self._next = np.full((2, len(alphabet) + 1), _UNKNOWN, np.int32)
        self._edits = np.full(2, NO_MATCH, np.int8)
        self._is_open = np.zeros(2, bool)
        self._number([])
        self._number([(self._root, 0)])

    def edits(self, words: TokenizedTexts) -> np.ndarray:
        """Return each word's minimum edit distance to a matching entry, or ``NO_MATCH``."""
        result = np.full(len(words.starts), NO_MATCH, np.int8)
        active, pos = np.arange(len(result)), words.starts
        states = np.full(len(result), _START, np.int32)
        while len(active):
            states = self._step(
                states, self._symbols.take(words.codes.take(pos), mode="clip")
            )
            pos = pos + 1
            can_advance = words.inside.take(pos) & self._is_open.take(states)
            finished = np.flatnonzero(~can_advance)
            pending = np.flatnonzero(can_advance)
            result[active.take(finished)] = self._edits.take(states.take(finished))
            active = active.take(pending)
            pos = pos.take(pending)
            states = states.take(pending)
        return result

    def _insert(self, term: str, max_edits: int) -> _TrieNode:
        path = [self._root]
        for char in term:
            path.append(
                path[-1].children.setdefault(int(self._symbols[ord(char)]), _TrieNode())
            )
        for node in path:
            node.budget = max(node.budget, max_edits)
        path[-1].accepts = max(path[-1].accepts, max_edits)
        return path[-1]

    def _step(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        num_symbols = self._next.shape[1]
        transition_idx = states.astype(np.int64) * num_symbols + symbols
        next_states = self._next.take(transition_idx)
        uncached = np.flatnonzero(next_states == _UNKNOWN)
        for state_id in set((transition_idx[uncached] // num_symbols).tolist()):
            self._expand(state_id)
        next_states[uncached] = self._next.take(transition_idx[uncached])
        return next_states

    def _expand(self, state_id: int) -> None:
        """Compute a state's transitions for insertions, substitutions and exact matches."""
        edit_targets, matches_by_symbol = [], {}
        for node, edits in self._states[state_id].items():
            targets = [node, *node.children.values()]
            edit_targets += [
                (target, edits + 1) for target in targets if edits < target.budget
            ]
            for symbol, child in node.children.items():
                matches_by_symbol.setdefault(symbol, []).append((child, edits))
        row = np.full(self._next.shape[1], self._number(edit_targets.copy()))
        for symbol, match_targets in matches_by_symbol.items():
            row[symbol] = self._number(edit_targets + match_targets)
        self._next[state_id] = row

    def _number(self, nfa_states: list[tuple[_TrieNode, int]]) -> int:
        """Get or create the DFA state id for ``nfa_states``, following deletions within budget.

        A state is open if more input can change the result: it is neither dead nor past a stem.
        """
        state = {}
        while nfa_states:
            node, edits = nfa_states.pop()
            if edits < state.get(node, node.budget + 1):
                state[node] = edits
                if edits < node.budget:
                    nfa_states += [
                        (child, edits + 1) for child in node.children.values()
                    ]
        state_id = self._numbers.setdefault(frozenset(state.items()), len(self._states))
        if state_id == len(self._states):
            self._states.append(state)
            if state_id == len(self._next):
                self._next = np.concatenate(
                    [self._next, np.full_like(self._next, _UNKNOWN)]
                )
                self._edits, self._is_open = np.tile(self._edits, 2), np.tile(
                    self._is_open, 2
                )
            accepting = [
                (node, edits) for node, edits in state.items() if edits <= node.accepts
            ]
            self._edits[state_id] = min(
                (edits for _, edits in accepting), default=NO_MATCH
            )
            stem_matched = any(node.is_stem and edits == 0 for node, edits in accepting)
            self._is_open[state_id] = state_id != _DEAD and not stem_matched
        return state_id
