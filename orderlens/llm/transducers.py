"""Weighted finite-state transducers that emit one output symbol per input symbol.

Weights are multiplied along a path and summed across paths.
"""

from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import TypeVar

State = TypeVar("State", bound=Hashable)

# (output symbol, weight, next state)
Arc = tuple[int, float, State]


@dataclass(frozen=True)
class Transducer:
    """A weighted transducer with start state 0. `arcs[state][symbol]` lists the transitions for an input symbol."""

    arcs: list[list[list[Arc[int]]]]
    is_final: list[bool]

    @classmethod
    def from_rule(
        cls,
        n_symbols: int,
        start_state: State,
        transition_fn: Callable[[State, int], Iterable[Arc[State]]],
        is_final: Callable[[State], bool] = lambda state: True,
    ) -> "Transducer":
        """Build a transducer from all states reachable from `start_state` through `transition_fn`."""
        states = [start_state]
        state_ids = {start_state: 0}
        arcs = []

        def get_state_id(state: State) -> int:
            if state not in state_ids:
                state_ids[state] = len(states)
                states.append(state)
            return state_ids[state]

        while len(arcs) < len(states):
            arc_groups = (
                transition_fn(states[len(arcs)], symbol) for symbol in range(n_symbols)
            )
            arcs.append(
                [
                    [
                        (output, weight, get_state_id(dst))
                        for output, weight, dst in group
                    ]
                    for group in arc_groups
                ]
            )
        return cls(arcs, [is_final(state) for state in states])

    def compose(self, other: "Transducer") -> "Transducer":
        """Return the composed transducer that applies `other` to the output of this one."""

        def compose_arcs(
            pair: tuple[int, int], symbol: int
        ) -> Iterator[Arc[tuple[int, int]]]:
            for intermediate, weight, dst in self.arcs[pair[0]][symbol]:
                for output, other_weight, other_dst in other.arcs[pair[1]][
                    intermediate
                ]:
                    yield output, weight * other_weight, (dst, other_dst)

        return self.from_rule(
            len(self.arcs[0]),
            (0, 0),
            compose_arcs,
            lambda pair: self.is_final[pair[0]] and other.is_final[pair[1]],
        )

    def weights_of(self, output_symbol: int, symbols: Sequence[int]) -> list[float]:
        """Return the total weight of the accepting paths that emit `output_symbol` at each input position.

        Uses the forward-backward algorithm, which runs in linear time.
        """
        forward: list[dict[int, float]] = [{0: 1.0}]
        for symbol in symbols:
            next_forward = defaultdict(float)
            for state, forward_weight in forward[-1].items():
                for _, weight, dst in self.arcs[state][symbol]:
                    next_forward[dst] += forward_weight * weight
            forward.append(next_forward)

        output_weights = [0.0] * len(symbols)
        backward = {state: float(self.is_final[state]) for state in forward.pop()}
        for position in reversed(range(len(symbols))):
            current_backward = dict.fromkeys(forward[position], 0.0)
            for state, forward_weight in forward[position].items():
                for output, weight, dst in self.arcs[state][symbols[position]]:
                    current_backward[state] += weight * backward[dst]
                    if output == output_symbol:
                        output_weights[position] += (
                            forward_weight * weight * backward[dst]
                        )
            backward = current_backward
        return output_weights
