"""SentencePiece vocabulary and the lattice of all possible segmentations of a batch of texts."""

import math
from collections.abc import Sequence
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from shelfcast.llm import arrays

NO_PIECE = -1

_SPACE_MARK = "▁"
_UNKNOWN_SURFACE = " ⁇ "
_PRIVATE_USE = range(0xF0000, 0x110000)
# Safe as a sentinel: this byte never occurs in UTF-8, so no piece contains it.
_TEXT_END = b"\xff"
# One NumPy call per step only pays off while many segments are active. After this many steps, process each separately.
_SHARED_STEPS = 1024


class Vocabulary:
    """The pieces of a serialized model as UTF-8 strings with log probabilities.

    Unigram models provide probabilities. BPE models only rank their pieces, so probabilities come from Zipf's law.
    """

    def __init__(self, model: bytes) -> None:
        self._processor = processor = SentencePieceProcessor(model_proto=model)
        ids = range(processor.get_piece_size())
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        normal_ids = [
            piece for piece in ids if not any(check(piece) for check in special_checks)
        ]
        surfaces = [self._surface(piece) for piece in ids]
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._prefix = b" " * processor.normalize("a").startswith(_SPACE_MARK)
        self._byte_pieces = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )

        self.widths = np.ones(len(ids), np.int64)
        self.widths[normal_ids] = [len(surfaces[piece]) for piece in normal_ids]
        scores = np.array([processor.get_score(piece) for piece in normal_ids])
        if np.array_equal(scores, scores.round()):
            frequencies = 1 / np.arange(1, len(scores) + 1)
            scores = np.log(frequencies / frequencies.sum())
        self.log_probs = np.full(len(ids), scores.min())
        self.log_probs[normal_ids] = scores
        self._is_unspanned = np.ones(1 << 16, bool)
        self._is_unspanned[
            [a | b << 8 for piece in normal_ids for a, b in pairwise(surfaces[piece])]
        ] = False
        self._build_trie({surfaces[piece]: piece for piece in normal_ids})

    def normalize(self, text: str) -> bytes:
        """Apply the model's normalization. Literal space marks stay distinct from spaces, so they round-trip."""
        placeholder = next(
            (chr(code) for code in _PRIVATE_USE if chr(code) not in text), _SPACE_MARK
        )
        normalized = self._processor.normalize(text.replace(_SPACE_MARK, placeholder))
        return (
            normalized.replace(_SPACE_MARK, " ")
            .replace(placeholder, _SPACE_MARK)
            .encode()
        )

    def decode(self, sequences: pa.ListArray) -> list[str | None]:
        """Decode each list of ids to text. Null and out-of-range ids decode as the unknown piece."""
        ids = sequences.flatten().fill_null(NO_PIECE).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self.widths)), ids, self._processor.unk_id()
        )
        _, byte_offsets, data = self._surfaces.take(ids).buffers()
        sequence_offsets = arrays.offsets(
            sequences.value_lengths().fill_null(0).to_numpy()
        )
        raw_texts = _split_bytes(
            data, np.frombuffer(byte_offsets, np.int64)[sequence_offsets]
        )
        return [
            (
                text.removeprefix(self._prefix).decode(errors="replace")
                if is_valid
                else None
            )
            for text, is_valid in zip(
                raw_texts.to_pylist(), sequences.is_valid().to_pylist()
            )
        ]

    def cuts(self, data: bytes) -> np.ndarray:
        """Return segment boundaries: 0 and every position between two bytes that are not adjacent in any piece."""
        byte_pairs = np.ndarray(len(data) - 1, "<u2", data, strides=1)
        return np.append(True, self._is_unspanned.take(byte_pairs)).nonzero()[0]

    def longest_pieces(self, data: np.ndarray) -> np.ndarray:
        """Return the longest piece starting at each byte, using byte fallback where none matches."""
        deepest_nodes = self._children.take(data).astype(np.int64)
        positions = np.arange(len(data))
        nodes = deepest_nodes
        depth = 1
        while len(active := nodes.nonzero()[0]):
            positions = positions.take(active)
            nodes = nodes.take(active)
            deepest_nodes[positions] = nodes
            nodes = self._children.take(nodes << 8 | data[depth:].take(positions))
            depth = depth + 1
        pieces = self._piece_within.take(deepest_nodes)
        unmatched = (pieces == NO_PIECE).nonzero()[0]
        pieces[unmatched] = self._byte_pieces[data[unmatched]]
        return pieces

    def _build_trie(self, pieces: dict[bytes, int]) -> None:
        """Build the trie and `shorter`, which links each piece to its longest prefix piece to list a node's edges."""
        prefixes = sorted(
            {
                surface[:length]
                for surface in pieces
                for length in range(len(surface) + 1)
            }
        )
        nodes = {prefix: node for node, prefix in enumerate(prefixes)}
        self._children = np.zeros(len(nodes) << 8, np.int32)
        self._piece_within, self.shorter = np.full(len(nodes), NO_PIECE), np.full(
            len(self.widths), NO_PIECE
        )
        for node, prefix in enumerate(prefixes[1:], start=1):
            parent = nodes[prefix[:-1]]
            self._children[parent << 8 | prefix[-1]] = node
            self._piece_within[node] = pieces.get(prefix, self._piece_within[parent])
            if prefix in pieces:
                self.shorter[pieces[prefix]] = self._piece_within[parent]

    def _surface(self, piece: int) -> bytes:
        token = self._processor.id_to_piece(piece)
        if self._processor.is_byte(piece):
            return bytes([int(token.strip("<>"), 16)])
        if self._processor.is_unknown(piece):
            return _UNKNOWN_SURFACE.encode()
        return (
            b""
            if self._processor.is_control(piece)
            else token.replace(_SPACE_MARK, " ").encode()
        )


@lru_cache(maxsize=1)
def load_vocabulary(model: bytes) -> Vocabulary:
    """Load the model's vocabulary, cached per worker process."""
    return Vocabulary(model)


class Lattice:
    """Byte positions connected by pieces. A path's weight is the product of its piece probabilities raised to `alpha`.

    All paths pass through boundaries that no piece can span, such as the start of a word. Segments between boundaries
    are independent, so the backward pass runs once per distinct segment (one node per byte) and sampling is vectorized.
    """

    def __init__(
        self, vocabulary: Vocabulary, texts: Sequence[str], alpha: float
    ) -> None:
        normalized = [vocabulary.normalize(text) + _TEXT_END for text in texts]
        offsets = arrays.offsets([len(text) for text in normalized])
        data = b"".join(normalized)
        self.starts = offsets[:-1]
        self.ends = offsets[1:] - 1
        self.widths = vocabulary.widths
        self._shorter = vocabulary.shorter
        self._scores = alpha * vocabulary.log_probs
        self._cuts = vocabulary.cuts(data)
        segments = _split_bytes(
            data, np.append(self._cuts, len(data))
        ).dictionary_encode()
        distinct = pc.binary_join_element_wise(
            segments.dictionary.cast(pa.binary()), b"", _TEXT_END
        )
        first_nodes = arrays.offsets(pc.binary_length(distinct).to_numpy())
        self._shifts = first_nodes[segments.indices.to_numpy()] - self._cuts
        self._longest = vocabulary.longest_pieces(
            np.frombuffer(distinct.buffers()[2], np.uint8, first_nodes[-1])
        )
        self._is_inner = np.ones(first_nodes[-1] + 1, bool)
        self._is_inner[first_nodes - 1] = False
        self._last_nodes = first_nodes[1:] - 2
        self._sum_paths()

    def options(self, position: int) -> dict[int, float]:
        """Map each piece starting at `position` to its transition log probability."""
        node = position + self._shifts.item(
            self._cuts.searchsorted(position, "right") - 1
        )
        piece, log_probs = self._longest.item(node), {}
        while piece != NO_PIECE:
            suffix_score = self._totals.item(node + self.widths.item(piece))
            log_probs[piece] = (
                self._scores.item(piece) + suffix_score - self._totals.item(node)
            )
            piece = self._shorter.item(piece)
        return log_probs

    def follow(
        self, start: int, pieces: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each consecutive piece's position, transition log probability, and whether it has an alternative."""
        positions = start + arrays.offsets(self.widths[pieces])[:-1]
        nodes = (
            positions + self._shifts[self._cuts.searchsorted(positions, "right") - 1]
        )
        has_alternative = self._shorter[self._longest[nodes]] != NO_PIECE
        return (
            positions,
            self._through(nodes, pieces) - self._totals[nodes],
            has_alternative,
        )

    def walk(
        self, starts: np.ndarray, uniforms: np.ndarray
    ) -> list[tuple[np.ndarray, float]]:
        """Sample a path from each text's position in `starts` to its end. Return its pieces and log probability."""
        first = self._cuts.searchsorted(starts, "right") - 1
        last = self._cuts.searchsorted(self.ends)
        segments = arrays.concat_ranges(first, last - first)
        shifts = self._shifts[segments]
        nodes = np.maximum(self._cuts[segments], starts.repeat(last - first)) + shifts
        totals = np.split(self._totals[nodes], (last - first).cumsum()[:-1])
        sampled = np.full(len(uniforms), NO_PIECE, np.int32)
        steps = 0
        while len(nodes) and steps < _SHARED_STEPS:
            positions = nodes - shifts
            sampled[positions] = pieces = self._draw(nodes, uniforms.take(positions))
            nodes += self.widths.take(pieces)
            active = self._is_inner.take(nodes).nonzero()[0]
            nodes = nodes.take(active)
            shifts = shifts.take(active)
            steps = steps + 1
        for node, position in zip(nodes.tolist(), (nodes - shifts).tolist()):
            self._walk_alone(node, uniforms[position:], sampled[position:])
        positions = (sampled != NO_PIECE).nonzero()[0]
        paths = np.split(sampled[positions], positions.searchsorted(self.starts[1:]))
        return [
            (path, float(self._scores.take(path).sum() - total.sum()))
            for path, total in zip(paths, totals)
        ]

    def _walk_alone(self, first: int, uniforms: np.ndarray, taken: np.ndarray) -> None:
        """Sample a piece at every remaining node of one segment and write those on the path from `first` to `taken`."""
        nodes = np.arange(
            first, self._last_nodes[self._last_nodes.searchsorted(first)] + 1
        )
        pieces = self._draw(nodes, uniforms[: len(nodes)])
        widths = self.widths[pieces].tolist()
        visited = []
        offset = 0
        while offset < len(widths):
            visited.append(offset)
            offset += widths[offset]
        taken[visited] = pieces[visited]

    def _draw(self, nodes: np.ndarray, uniforms: np.ndarray) -> np.ndarray:
        """Pick one piece per node by inverse CDF sampling, with candidates ordered from longest to shortest."""
        pieces = self._longest.take(nodes)
        residuals = uniforms - self._chance_of_longest.take(nodes)
        candidates = pieces
        pending = rejected = (residuals >= 0).nonzero()[0]
        while len(pending):
            pieces[pending] = candidates = self._shorter.take(candidates.take(rejected))
            # The shortest piece is always accepted, so its probability is not needed.
            active = (self._shorter.take(candidates) != NO_PIECE).nonzero()[0]
            pending = pending.take(active)
            candidates = candidates.take(active)
            rejected = rejected.take(active)
            nodes = nodes.take(rejected)
            residuals = residuals.take(rejected) - np.exp(
                self._through(nodes, candidates) - self._totals.take(nodes)
            )
            rejected = (residuals >= 0).nonzero()[0]
            pending = pending.take(rejected)
        return pieces

    def _through(self, nodes: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        return self._scores.take(pieces) + self._totals.take(
            nodes + self.widths.take(pieces)
        )

    def _sum_paths(self) -> None:
        """Run the backward pass: compute the log total weight of all paths from each node to the end of its segment."""
        self._totals, self._chance_of_longest = np.zeros((2, len(self._longest)))
        nodes, steps = self._last_nodes, 0
        while len(nodes) and steps < _SHARED_STEPS:
            pieces = self._longest[nodes]
            active = np.arange(len(nodes))
            longest_scores = self._through(nodes, pieces)
            sum_exp = np.ones(len(nodes))
            while len(
                remaining := ((pieces := self._shorter[pieces]) != NO_PIECE).nonzero()[
                    0
                ]
            ):
                active = active[remaining]
                pieces = pieces[remaining]
                sum_exp[active] += np.exp(
                    self._through(nodes[active], pieces) - longest_scores[active]
                )
            self._totals[nodes], self._chance_of_longest[nodes] = (
                longest_scores + np.log(sum_exp),
                1 / sum_exp,
            )
            nodes = nodes.compress(self._is_inner[nodes - 1]) - 1
            steps = steps + 1
        for node in nodes.tolist():
            self._sum_alone(node)

    def _sum_alone(self, node: int) -> None:
        """Continue the backward pass for a single segment, from `node` to the segment's start."""
        totals, longest_probs, is_inner = map(
            memoryview, (self._totals, self._chance_of_longest, self._is_inner)
        )
        longest, shorter, scores, widths = map(
            memoryview, (self._longest, self._shorter, self._scores, self.widths)
        )
        while is_inner[node]:
            piece = longest[node]
            longest_score = scores[piece] + totals[node + widths[piece]]
            sum_exp = 1.0
            while (piece := shorter[piece]) != NO_PIECE:
                sum_exp += math.exp(
                    scores[piece] + totals[node + widths[piece]] - longest_score
                )
            totals[node], longest_probs[node] = (
                longest_score + math.log(sum_exp),
                1 / sum_exp,
            )
            node -= 1


def _split_bytes(data: bytes | pa.Buffer, offsets: np.ndarray) -> pa.LargeBinaryArray:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
