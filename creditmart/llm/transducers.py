"""Weighted finite-state transducers. Costs add along a path, and the best path has the lowest cost."""

import math
from collections.abc import Callable, Hashable, Iterable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

Arc = tuple[Hashable, str, float]


class Transducer(NamedTuple):
    """A weighted transducer whose `arcs(state, symbol)` yields (next state, output, cost) tuples.

    A state with an infinite `final` cost is non-accepting.
    """

    start: Hashable
    arcs: Callable[[Hashable, str], Iterable[Arc]]
    final: Callable[[Hashable], float] = lambda state: 0.0


class TransitionTable(NamedTuple):
    """A transducer with precomputed arcs and integer state IDs. The start state is 0."""

    arcs: Sequence[Mapping[str, Sequence[Arc]]]
    final: Sequence[float]


def compose(*transducers: Transducer) -> Transducer:
    """Compose `transducers` in order, so that each reads the output of the previous one."""

    def compose_pair(first: Transducer, second: Transducer) -> Transducer:
        def arcs(state: tuple, symbol: str) -> Iterable[Arc]:
            for first_state, first_output, first_cost in first.arcs(state[0], symbol):
                for second_state, output, second_cost in second.arcs(
                    state[1], first_output
                ):
                    yield (first_state, second_state), output, first_cost + second_cost

        def final_cost(state: tuple) -> float:
            return first.final(state[0]) + second.final(state[1])

        return Transducer((first.start, second.start), arcs, final_cost)

    return reduce(compose_pair, transducers)


def tabulate(transducer: Transducer, alphabet: Sequence[str]) -> TransitionTable:
    """Build the transition table for all states reachable over `alphabet`."""
    states, arcs = [transducer.start], []

    def get_or_create_state_id(state: Hashable) -> int:
        if state not in states:
            states.append(state)
        return states.index(state)

    while len(arcs) < len(states):
        outgoing_arcs = {
            symbol: transducer.arcs(states[len(arcs)], symbol) for symbol in alphabet
        }
        arcs.append(
            {
                symbol: [
                    (get_or_create_state_id(state), output, cost)
                    for state, output, cost in symbol_arcs
                ]
                for symbol, symbol_arcs in outgoing_arcs.items()
            }
        )
    return TransitionTable(arcs, [transducer.final(state) for state in states])


def strength_to_cost(strength: float) -> float:
    """Convert a strength multiplier to an additive path cost (its negative log)."""
    return -math.log(strength)
