"""Streaming Viterbi segmentation, vectorized over a batch of strings.

Each string occupies one *lane* of the batch, and all lanes advance one character per step. A lane
keeps only its active trie matches, which start at most one piece length back, and the backpointers
since its last commit. Once all surviving paths converge on one boundary, later input cannot change
the segmentation before it, so those pieces are committed and their trellis columns are dropped.

With a unigram vocabulary, a piece's score is its log probability. A merge (BPE) vocabulary has
ranks instead, but its segmentation is the only one in which every adjacent pair of pieces, encoded
in isolation, yields the same two pieces. Scoring such transitions 0 and all others minus infinity
makes the same search return exactly the ids that a model trained with that vocabulary expects.
"""

import math
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd

from cricflow.llm import arrays

NO_PIECE = -1

_CHARACTER_BITS = 21
_ROOT, _UNKNOWN_NODE = 0, 1
_PAIR_CACHE_SIZE = 2_097_143

# One vectorized step takes as long as processing this many characters of one lane in pure Python.
_CHARACTERS_PER_STEP = 16


class Lattice:
    """A trie of vocabulary pieces, with transition scores between pieces."""

    def __init__(
        self, vocab: Mapping[str, tuple[int, float]], unk_id: int, is_merged: bool
    ):
        """``vocab`` maps text to (id, score); ``unk_id`` covers out-of-vocabulary characters."""
        vocab = {
            text: entry
            for text, entry in vocab.items()
            if all(c in vocab for c in text)
        }
        size = max(unk_id, *(piece_id for piece_id, _ in vocab.values())) + 1
        self.unknown = unk_id
        self.longest = max(map(len, vocab))
        self.lengths = np.ones(size, np.int64)
        self._texts = [""] * size
        self._scores = np.zeros(size)
        self._merges = (
            {text: score for text, (_, score) in vocab.items()} if is_merged else None
        )
        self._verdicts = np.full(_PAIR_CACHE_SIZE * is_merged, -1)

        # A node's id is the index of its (parent, character) key; the first two use sentinel keys.
        nodes = {-1: _ROOT, -2: _UNKNOWN_NODE}
        terminals = {_UNKNOWN_NODE: unk_id}
        depths = [0, 1]
        for text, (piece_id, score) in vocab.items():
            self._texts[piece_id], self.lengths[piece_id], self._scores[piece_id] = (
                text,
                len(text),
                score,
            )
            node = _ROOT
            for depth, character in enumerate(text, start=1):
                node = nodes.setdefault(
                    node << _CHARACTER_BITS | ord(character), len(nodes)
                )
                depths += [depth] * (len(nodes) - len(depths))
            terminals[node] = piece_id
        self._node_of = nodes
        self._nodes = pd.Index(list(nodes))
        self.node_depths = np.array(depths)
        self.node_pieces = np.array(
            [terminals.get(node, NO_PIECE) for node in range(len(nodes))]
        )

    def advance(self, nodes: np.ndarray, characters: np.ndarray) -> np.ndarray:
        """Return each node's child for its character, or -1; the root always has a match."""
        children = self._nodes.get_indexer(nodes << _CHARACTER_BITS | characters)
        children[(children < 0) & (nodes == _ROOT)] = _UNKNOWN_NODE
        return children

    def advance_one(self, node: int, character: str) -> int | None:
        """Advance a single node like ``advance``, returning None if no child matches."""
        fallback = _UNKNOWN_NODE if node == _ROOT else None
        return self._node_of.get(node << _CHARACTER_BITS | ord(character), fallback)

    def step_scores(self, prev_pieces: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        """Return the transition score from each previous piece to the piece that follows it."""
        if self._merges is None:
            return self._scores[pieces]
        pairs = prev_pieces * np.int64(len(self._texts)) + pieces
        cache_entries = self._verdicts[pairs % _PAIR_CACHE_SIZE]
        cache_misses = np.flatnonzero(cache_entries >> 1 != pairs)
        if len(cache_misses):
            distinct, inverse = arrays.factorize(pairs[cache_misses])
            new_entries = distinct << 1 | [
                self._stay_apart(pair) for pair in distinct.tolist()
            ]
            self._verdicts[distinct % _PAIR_CACHE_SIZE] = new_entries
            cache_entries[cache_misses] = new_entries[inverse]
        return np.where(cache_entries & 1, 0, -np.inf)

    def _stay_apart(self, pair: int) -> bool:
        """Return whether BPE (best, then leftmost merge first) re-encodes the pair unchanged."""
        texts = [self._texts[piece_id] for piece_id in divmod(pair, len(self._texts))]
        parts = list("".join(texts))
        get_score = self._merges.get
        scores = [
            get_score(left + right, -math.inf) for left, right in zip(parts, parts[1:])
        ]
        while scores and (best_score := max(scores)) > -math.inf:
            merge_idx = scores.index(best_score)
            parts[merge_idx] += parts.pop(merge_idx + 1)
            del scores[merge_idx]
            for i in range(max(merge_idx - 1, 0), min(merge_idx + 1, len(scores))):
                scores[i] = get_score(parts[i] + parts[i + 1], -math.inf)
        return parts == [text for text in texts if text]


def find_best_pieces(lattice: Lattice, texts: list[str]) -> np.ndarray:
    """Return the id of the piece ending at each character of the texts, or ``NO_PIECE``.

    A vectorized step costs the same for one lane as for hundreds, so texts that are far longer
    than the rest are segmented sequentially in pure Python.
    """
    lengths = np.fromiter(map(len, texts), np.int64)
    starts = arrays.lengths_to_offsets(lengths)
    longest_first = np.argsort(-lengths, stable=True)
    sorted_lengths = lengths[longest_first]
    num_unbatched = np.argmin(
        arrays.lengths_to_offsets(sorted_lengths)
        + _CHARACTERS_PER_STEP * np.append(sorted_lengths, 0)
    )

    characters = np.frombuffer("".join(texts).encode("utf-32-le"), "<i4")
    batch_idx = longest_first[num_unbatched:]
    pieces = BatchedViterbiSearch(
        lattice, characters, starts[batch_idx], lengths[batch_idx]
    ).run()
    for lane in longest_first[:num_unbatched]:
        lane_pieces = np.fromiter(stream_pieces(lattice, texts[lane]), np.int32)
        pieces[starts[lane] + np.cumsum(lattice.lengths[lane_pieces]) - 1] = lane_pieces
    return pieces


@dataclass(slots=True, eq=False)
class _Path:
    """The best path to a boundary; its backpointer is cleared once the prefix is committed."""

    end: int
    score: float
    piece: int
    before: "_Path | None"

    def commit(self) -> list[int]:
        pieces, path = [], self
        while path.before:
            pieces.append(path.piece)
            path = path.before
        self.before = None
        return pieces[::-1]


def stream_pieces(lattice: Lattice, characters: Iterable[str]) -> Iterator[int]:
    """Yield the piece ids of a single string as they become final."""

    @lru_cache(maxsize=2**16)
    def score_transition(prev_piece: int, piece: int) -> float:
        return lattice.step_scores(np.array([prev_piece]), np.array([piece])).item()

    best, active, next_check = _Path(0, 0.0, lattice.unknown, None), [], lattice.longest
    for end, character in enumerate(characters, start=1):
        candidates, active, best = [(_ROOT, best), *active], [], None
        for node, path in candidates:
            if (node := lattice.advance_one(node, character)) is None:
                continue
            active.append((node, path))
            if (piece := lattice.node_pieces.item(node)) != NO_PIECE:
                score = path.score + score_transition(path.piece, piece)
                if best is None or score >= best.score:
                    best = _Path(end, score, piece, path)
        if end >= next_check:
            survivors = {best, *(path for _, path in active)}
            while len(survivors) > 1:
                latest = max(survivors, key=lambda path: path.end)
                survivors = survivors - {latest} | {latest.before}
            common_ancestor = survivors.pop()
            next_check = end + max(lattice.longest, end - common_ancestor.end)
            yield from common_ancestor.commit()
    yield from best.commit()


class BatchedViterbiSearch:
    """Vectorized Viterbi search over lanes that must be sorted by descending length.

    This ordering guarantees that the active lanes are always a prefix of the batch.
    """

    def __init__(
        self,
        lattice: Lattice,
        characters: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
    ):
        self._lattice = lattice
        self._characters = characters
        self._starts, self._lengths = starts, lengths
        self._pieces = np.full(len(characters), NO_PIECE, np.int32)
        self._committed = np.zeros(np.count_nonzero(lengths), np.int64)
        # Best score and last piece, indexed by boundary (``_base`` to ``_position``) and lane.
        self._base = self._position = 0
        self._scores = np.zeros((1, len(self._committed)))
        self._last = np.full(self._scores.shape, lattice.unknown, np.int32)
        self._open_lanes = self._open_nodes = np.zeros(0, np.int64)
        self.widest_window = 0

    def run(self) -> np.ndarray:
        """Return the id of the piece ending at each character, or ``NO_PIECE``."""
        while len(self._committed):
            # Back off convergence checks while paths remain diverged, to keep the runtime linear.
            stride = max(self._lattice.longest, self._position - self._base)
            stride = min(stride, int(self._lengths[0]) - self._position)
            pad_width = ((0, stride), (0, 0))
            self._scores = np.pad(self._scores, pad_width, constant_values=-np.inf)
            self._last = np.pad(self._last, pad_width)
            self.widest_window = max(self.widest_window, len(self._last))
            for _ in range(stride):
                self._step()
            self._commit()
        return self._pieces

    def _running(self) -> int:
        return len(self._lengths) - self._lengths[::-1].searchsorted(
            self._position, "right"
        )

    def _step(self) -> None:
        lattice = self._lattice
        num_active = self._running()
        is_active = self._open_lanes < num_active
        lanes = np.concatenate([np.arange(num_active), self._open_lanes[is_active]])
        nodes = np.concatenate(
            [np.full(num_active, _ROOT), self._open_nodes[is_active]]
        )
        nodes = lattice.advance(
            nodes, self._characters[self._starts[lanes] + self._position]
        )
        matched_idx = np.flatnonzero(nodes >= 0)
        self._open_lanes, self._open_nodes = lanes[matched_idx], nodes[matched_idx]
        self._position += 1

        pieces = lattice.node_pieces[self._open_nodes]
        terminal_idx = np.flatnonzero(pieces != NO_PIECE)
        lanes = self._open_lanes[terminal_idx]
        pieces = pieces[terminal_idx]
        column = self._position - self._base
        prev_idx = (column - lattice.lengths[pieces], lanes)
        path_scores = self._scores[prev_idx] + lattice.step_scores(
            self._last[prev_idx], pieces
        )
        np.maximum.at(self._scores[column], lanes, path_scores)
        # Longer pieces come later in the array, so ties resolve to the longest piece.
        best_idx = np.flatnonzero(path_scores == self._scores[column][lanes])
        self._last[column][lanes[best_idx]] = pieces[best_idx]

    def _step_back(self, boundaries: np.ndarray, lanes: np.ndarray) -> np.ndarray:
        return (
            boundaries
            - self._lattice.lengths[self._last[boundaries - self._base, lanes]]
        )

    def _meeting_points(self, num_active: int) -> np.ndarray:
        """Return the latest boundary shared by all surviving paths in each active lane."""
        is_active = self._open_lanes < num_active
        lanes = np.concatenate([np.arange(num_active), self._open_lanes[is_active]])
        depths = np.pad(
            self._lattice.node_depths[self._open_nodes[is_active]], (num_active, 0)
        )
        boundaries = self._position - depths
        convergence_points = np.full(num_active, self._position)
        while True:
            np.minimum.at(convergence_points, lanes, boundaries)
            pending_idx = np.flatnonzero(boundaries > convergence_points[lanes])
            if not len(pending_idx):
                return convergence_points
            boundaries[pending_idx] = self._step_back(
                boundaries[pending_idx], lanes[pending_idx]
            )

    def _commit(self) -> None:
        num_active = self._running()
        finished_lengths = self._lengths[num_active : len(self._committed)]
        commit_offsets = np.concatenate(
            [self._meeting_points(num_active), finished_lengths]
        )
        lanes = np.arange(len(commit_offsets))
        boundaries = commit_offsets
        while (is_pending := boundaries > self._committed[lanes]).any():
            lanes = lanes[is_pending]
            boundaries = boundaries[is_pending]
            pieces = self._last[boundaries - self._base, lanes]
            self._pieces[self._starts[lanes] + boundaries - 1] = pieces
            boundaries = boundaries - self._lattice.lengths[pieces]

        self._committed = commit_offsets[:num_active]
        shift = int(self._committed.min(initial=self._position)) - self._base
        self._scores, self._last = (
            self._scores[shift:, :num_active],
            self._last[shift:, :num_active],
        )
        self._base += shift
