"""Find the shortest path through each of many chains of steps, breaking ties lexicographically by label.

A node is a position in a chain paired with one of `NUM_STATES` states. Dynamic programming computes each node's
cost-to-go and the *optimal arcs*, which lie on a shortest path to the end. As in suffix array construction, prefix
doubling ranks each arc by the smallest sequence of 1, 2, 4, ... labels that starts with it, building jump pointers of
the same lengths. Label sequences are never built or compared, and path reconstruction takes O(log n) passes.

A segment of steps reduces to a single step, with one arc per best path through it, using its cost and its rank as the
label. A chain too long for one task is solved per segment, then as the shorter chain of their `transition_costs`.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from shelfcast.llm import arrays

NUM_STATES = 4

_STEPS_PER_BATCH = 1 << 15


@dataclass(frozen=True)
class Steps:
    """The outgoing arcs of each state before each step, as arrays indexed by step, state and arc.

    `hops` holds each arc's target state, plus `NUM_STATES` if it advances a step. A shortest path needs at most
    `detours` consecutive non-advancing arcs. Missing arcs have infinite cost, and a node's arcs have distinct labels.
    """

    costs: np.ndarray
    hops: np.ndarray
    labels: np.ndarray
    detours: int = 0


StepReader = Callable[[pa.Array], Steps]


class RankedPaths:
    """The shortest path from every node to the exit state of its chain. `steps` holds all chains, concatenated."""

    def __init__(
        self, steps: Steps, lengths: np.ndarray, exit_states: np.ndarray
    ) -> None:
        offsets = arrays.offsets(lengths + 1)
        self._firsts = offsets[:-1]
        positions = arrays.concat_ranges(self._firsts, lengths)
        targets = positions[:, None, None] * NUM_STATES + steps.hops

        cost_to_go = np.full((offsets[-1], NUM_STATES), np.inf)
        cost_to_go[offsets[1:] - 1, exit_states] = 0
        ends = lengths.cumsum()
        for distance in range(1, lengths.max(initial=0) + 1):
            idx = ends[lengths >= distance] - distance
            for _ in range(steps.detours + 1):
                cost_to_go[positions[idx]] = (
                    steps.costs[idx] + cost_to_go.ravel()[targets[idx]]
                ).min(axis=2)

        path_costs = steps.costs + cost_to_go.ravel()[targets]
        optimal = np.nonzero(
            (path_costs == cost_to_go[positions, :, None]) & np.isfinite(path_costs)
        )
        self.costs = cost_to_go[self._firsts]
        self._rank(
            positions[optimal[0]] * NUM_STATES + optimal[1],
            targets[optimal],
            steps.labels[optimal],
            cost_to_go.size,
        )

    def _rank(
        self,
        sources: np.ndarray,
        targets: np.ndarray,
        labels: np.ndarray,
        num_nodes: int,
    ) -> None:
        """Rank arcs by prefix doubling: each pass pairs an arc's rank with that of the best arc from its target."""
        (starts, _), arcs = arrays.find_runs(sources), np.arange(len(sources))
        ranks, self._jumps = labels + 1, []
        while True:
            best = np.minimum.reduceat(ranks * len(arcs) + arcs, starts) % max(
                len(arcs), 1
            )
            # A terminal node keeps rank 0, so it sorts first, and points to itself.
            node_ranks = np.zeros(num_nodes, np.int64)
            jump = np.arange(num_nodes, dtype=np.int32)
            node_ranks[sources[best]], jump[sources[best]] = ranks[best], targets[best]
            self._jumps.append(jump)
            target_ranks = node_ranks[targets]
            if not target_ranks.any():
                break
            ranks = (
                np.unique(
                    ranks * (target_ranks.max() + 1) + target_ranks, return_inverse=True
                )[1]
                + 1
            )
            targets = jump[targets]
        self._labels = np.full(num_nodes, -1)
        self._labels[sources[best]] = labels[best]
        self.ranks = node_ranks.reshape(-1, NUM_STATES)[self._firsts]

    def follow(self, entry_states: np.ndarray) -> pa.ListArray:
        """Reconstruct each chain's shortest path from its entry state, as arcs with `label`, `step` and `state`."""
        chains = np.arange(len(entry_states))
        nodes = self._firsts * NUM_STATES + entry_states
        depths = np.zeros_like(chains)
        for level, jump in enumerate(self._jumps):
            nodes = np.concatenate([nodes, jump[nodes]])
            has_next = self._labels[nodes] >= 0
            nodes = nodes[has_next]
            chains = np.tile(chains, 2)[has_next]
            depths = np.concatenate([depths, depths + (1 << level)])[has_next]
        order = np.lexsort((depths, chains))
        positions, states = np.divmod(nodes[order], NUM_STATES)
        arcs = pa.StructArray.from_arrays(
            [
                self._labels[nodes[order]],
                (positions - self._firsts[chains[order]]).astype("i4"),
                states.astype("i4"),
            ],
            ["label", "step", "state"],
        )
        return arrays.to_list_array(
            arcs, np.bincount(chains, minlength=len(entry_states))
        )


def shortest_path(
    steps: Column, entry_state: Column, exit_state: Column, read_steps: StepReader
) -> Column:
    """Return the `cost` and `arcs` of the shortest path through an array of steps, parsed by `read_steps`."""

    @arrow_udf("cost double, arcs array<struct<label: long, step: int, state: int>>")
    def shortest_path_udf(
        chains: pa.Array, entry_states: pa.Array, exit_states: pa.Array
    ) -> pa.Array:
        def solve_batch(batch: slice, lengths: np.ndarray) -> pa.Array:
            paths = RankedPaths(
                read_steps(chains[batch].flatten()),
                lengths,
                exit_states[batch].to_numpy(),
            )
            start_states = entry_states[batch].to_numpy()
            costs = paths.costs[np.arange(len(start_states)), start_states]
            return pa.StructArray.from_arrays(
                [costs, paths.follow(start_states)], ["cost", "arcs"]
            )

        return _solve_in_batches(chains, solve_batch)

    return shortest_path_udf(steps, entry_state, exit_state)


def transition_costs(steps: Column, read_steps: StepReader) -> Column:
    """Return the `costs` and `ranks` of the shortest paths through an array of steps, by entry then exit state."""

    @arrow_udf("costs array<double>, ranks array<long>")
    def transition_costs_udf(chains: pa.Array) -> pa.Array:
        def solve_batch(batch: slice, lengths: np.ndarray) -> pa.Array:
            # Rank all exit states together so that ranks are comparable across them.
            tiled_steps = read_steps(
                pa.concat_arrays([chains[batch].flatten()] * NUM_STATES)
            )
            paths = RankedPaths(
                tiled_steps,
                np.tile(lengths, NUM_STATES),
                np.arange(NUM_STATES).repeat(len(lengths)),
            )
            tables = (
                table.reshape(NUM_STATES, -1).T.ravel()
                for table in (paths.costs, paths.ranks)
            )
            sizes = np.full(len(lengths), NUM_STATES * NUM_STATES)
            return pa.StructArray.from_arrays(
                [arrays.to_list_array(table, sizes) for table in tables],
                ["costs", "ranks"],
            )

        return _solve_in_batches(chains, solve_batch)

    return transition_costs_udf(steps)


def read_crossings(stretches: pa.StructArray) -> Steps:
    """Convert per-segment `transition_costs` into the steps of a shorter chain."""
    shape = (len(stretches), NUM_STATES, NUM_STATES)
    costs, ranks = (
        stretches.field(name).flatten().to_numpy().reshape(shape)
        for name in ("costs", "ranks")
    )
    return Steps(
        costs, np.broadcast_to(NUM_STATES + np.arange(NUM_STATES), shape), ranks
    )


def _solve_in_batches(
    chains: pa.ListArray, solve: Callable[[slice, np.ndarray], pa.Array]
) -> pa.Array:
    lengths = chains.value_lengths().to_numpy().astype(np.int64)
    return pa.concat_arrays(
        [
            solve(batch, lengths[batch])
            for batch in arrays.batch_slices(lengths, _STEPS_PER_BATCH)
        ]
    )
