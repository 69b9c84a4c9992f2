"""Exact solvers for batting order and bowling rotation, vectorized over a batch of teams."""

import sys
from itertools import product

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def best_places(runs: np.ndarray) -> np.ndarray:
    """Return the player for each position, maximizing the sum of ``runs[team, player, position]``.

    Uses bitmask dynamic programming: the optimal assignment of the first k positions depends only
    on which k players fill them.
    """
    n_teams, n_players, _ = runs.shape
    max_runs = np.zeros((1 << n_players, n_teams))
    last_player = np.zeros((1 << n_players, n_teams), dtype=np.int8)
    for mask in range(1, 1 << n_players):
        players = np.flatnonzero(mask >> np.arange(n_players) & 1)
        totals = max_runs[mask ^ (1 << players)] + runs[:, players, len(players) - 1].T
        max_runs[mask], last_player[mask] = (
            totals.max(axis=0),
            players[totals.argmax(axis=0)],
        )

    order = np.empty((n_teams, n_players), dtype=np.int32)
    remaining_mask = np.full(n_teams, (1 << n_players) - 1)
    for position in reversed(range(n_players)):
        order[:, position] = last_player[remaining_mask, np.arange(n_teams)]
        remaining_mask ^= 1 << order[:, position]
    return order


def solve_min_cost_rotation(
    cost: np.ndarray, phase_overs: tuple[int, ...], quota: int
) -> np.ndarray:
    """Return the bowler for each over, minimizing the sum of per-over ``cost[fixture, bowler, phase]``.

    No bowler may exceed ``quota`` overs or, since ends change, bowl consecutive overs. With
    even-length phases this caps a bowler at half of any phase, and any allocation within that
    cap can be scheduled.
    """
    allocation = _allocate_overs(cost, phase_overs, quota)
    fixture_indices = np.arange(len(cost))
    rotation = []
    for phase, overs in enumerate(phase_overs):
        for _ in range(overs):
            remaining_overs = allocation[:, :, phase].copy()
            if rotation:
                remaining_overs[fixture_indices, rotation[-1]] = 0
            rotation.append(remaining_overs.argmax(axis=1))
            allocation[fixture_indices, rotation[-1], phase] -= 1
    return np.stack(rotation, axis=1).astype(np.int32)


def _allocate_overs(
    cost: np.ndarray, phase_overs: tuple[int, ...], quota: int
) -> np.ndarray:
    """Allocate overs per fixture, bowler and phase at minimum cost by dynamic programming."""
    n_fixtures, n_bowlers, _ = cost.shape
    splits = np.array(
        [
            s
            for s in product(*[range(n // 2 + 1) for n in phase_overs])
            if sum(s) <= quota
        ]
    )
    state_shape = tuple(overs + 1 for overs in phase_overs)
    min_cost = np.full((*state_shape, n_fixtures), np.inf)
    min_cost[(0,) * len(state_shape)] = 0.0
    backpointers = np.zeros((n_bowlers, *state_shape, n_fixtures), dtype=np.int8)
    for bowler in range(n_bowlers):
        prev_cost = min_cost
        min_cost = np.full_like(min_cost, np.inf)
        for split_idx, split in enumerate(splits):
            to_states = tuple(slice(overs, None) for overs in split)
            from_states = tuple(
                slice(size - overs) for size, overs in zip(state_shape, split)
            )
            candidate_cost = prev_cost[from_states] + (cost[:, bowler] * split).sum(
                axis=1
            )
            is_cheaper = candidate_cost < min_cost[to_states]
            min_cost[to_states][is_cheaper] = candidate_cost[is_cheaper]
            backpointers[bowler][to_states][is_cheaper] = split_idx

    allocation = np.empty(cost.shape, dtype=int)
    unallocated = np.tile(phase_overs, (n_fixtures, 1))
    for bowler in reversed(range(n_bowlers)):
        allocation[:, bowler] = splits[
            backpointers[bowler][(*unallocated.T, np.arange(n_fixtures))]
        ]
        unallocated -= allocation[:, bowler]
    return allocation


def solve_in_batches(matrices, solver) -> list[np.ndarray]:
    """Batch matrices by row count, apply ``solver`` and return the solutions in input order."""
    matrices = [np.stack(matrix) for matrix in matrices]
    sizes = np.array([len(matrix) for matrix in matrices])
    solutions = [None] * len(matrices)
    for size in np.unique(sizes):
        indices = np.flatnonzero(sizes == size)
        for batch in np.array_split(indices, -(-len(indices) // 1024)):
            for idx, solution in zip(
                batch, solver(np.stack([matrices[i] for i in batch]))
            ):
                solutions[idx] = solution
    return solutions
