"""Learn the format of a set of strings as a probabilistic automaton (ALERGIA; Carrasco and Oncina, 1994).

The strings are counted in a prefix tree. States are processed from most to least visited, and each is merged into an
earlier one if their next-character distributions, and those of their successors, do not differ significantly. A rare
state is compatible with almost any other, so the merge target is the most visited candidate, not the most similar.
"""

from collections import Counter
from collections.abc import Iterable
from math import log, log2, sqrt

_END_SYMBOL = ""
_ALPHABET_SIZE = 96


class _State:
    def __init__(self):
        self.visits = 0
        self.counts: dict[str, int] = {}
        self.next: dict[str, _State] = {}

    def count(self, symbol: str, occurrences: int) -> None:
        self.visits += occurrences
        self.counts[symbol] = self.counts.get(symbol, 0) + occurrences

    def distance(self, other: "_State") -> float:
        symbols = self.counts.keys() | other.counts.keys()
        return max(
            abs(
                self.counts.get(s, 0) / self.visits
                - other.counts.get(s, 0) / other.visits
            )
            for s in symbols
        )


class Automaton:
    """A deterministic automaton with next-character and termination probabilities for each state.

    Args:
        examples: Training strings. If empty, every character is equally likely.
        significance: Significance level of the Hoeffding test that distinguishes two states. Lower values merge more
            states. More examples mean more tests and more false positives, so the level is capped at 1 / the number of
            examples.
    """

    def __init__(self, examples: Iterable[str], significance: float = 0.05):
        root = _build_prefix_tree(sorted(examples))
        states = _merge_states(
            root, sqrt(log(2 * max(1 / significance, root.visits)) / 2)
        )
        state_ids = {state: index for index, state in enumerate(states)}
        self.moves = [
            {symbol: state_ids[target] for symbol, target in state.next.items()}
            for state in states
        ]
        self.counts = [state.counts for state in states]
        self.visits = [state.visits for state in states]
        frequencies = sum(map(Counter, self.counts), Counter())
        self.unseen = 1 / _ALPHABET_SIZE / (frequencies.total() + 1)
        self.prior = {
            symbol: self.unseen + count / (frequencies.total() + 1)
            for symbol, count in frequencies.items()
        }

    def log_likelihood(self, value: str) -> float:
        """Return the log-likelihood of ``value`` in bits.

        Each state backs off to the overall character frequencies. A character with no transition leaves the state
        unchanged.
        """
        state, log_prob = 0, 0.0
        for symbol in (*value, _END_SYMBOL):
            smoothed_count = self.counts[state].get(symbol, 0) + self.prior.get(
                symbol, self.unseen
            )
            log_prob += log2(smoothed_count / (self.visits[state] + 1))
            state = self.moves[state].get(symbol, state)
        return log_prob


def _build_prefix_tree(examples: Iterable[str]) -> _State:
    root = _State()
    for example in examples:
        state = root
        for symbol in example:
            state.count(symbol, 1)
            state = state.next.get(symbol) or state.next.setdefault(symbol, _State())
        state.count(_END_SYMBOL, 1)
    return root


def _merge_states(root: _State, tolerance: float) -> list[_State]:
    states = {root: None}
    while frontier := [
        (state, symbol)
        for state in states
        for symbol, child in state.next.items()
        if child not in states
    ]:
        parent, symbol = max(
            frontier, key=lambda transition: transition[0].next[transition[1]].visits
        )
        subtree = parent.next[symbol]
        if compatible_states := [
            state for state in states if _is_compatible(state, subtree, tolerance)
        ]:
            parent.next[symbol] = max(compatible_states, key=lambda state: state.visits)
            _fold_subtree(subtree, parent.next[symbol])
        else:
            states[subtree] = None
    return list(states)


def _is_compatible(state: _State, subtree: _State, tolerance: float) -> bool:
    stack = [(state, subtree)]
    while stack:
        left, right = stack.pop()
        bound = tolerance * (1 / sqrt(left.visits) + 1 / sqrt(right.visits))
        if bound < 1:
            if left.distance(right) > bound:
                return False
            stack += [
                (left.next[symbol], child)
                for symbol, child in right.next.items()
                if symbol in left.next
            ]
    return True


def _fold_subtree(subtree: _State, state: _State) -> None:
    stack = [(subtree, state)]
    while stack:
        source, target = stack.pop()
        for symbol, occurrences in source.counts.items():
            target.count(symbol, occurrences)
        for symbol, child in source.next.items():
            if (existing := target.next.setdefault(symbol, child)) is not child:
                stack.append((child, existing))
