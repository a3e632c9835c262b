"""The lattice of SentencePiece pieces over many stretches of text, and Viterbi's search through it.

In a unigram model an edge scores what its piece does. A BPE model fits the same search: a sequence of pieces is the
BPE encoding of its text exactly if BPE leaves each two neighbours as they are. So an edge scores 0 after such a
neighbour and minus infinity after any other, and the one finite path is the encoding.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from millrace.llm.batches import (
    slice_by_size,
    to_list_array,
    counts_to_offsets,
    expand_ranges,
)
from millrace.llm.words import HASH_MULTIPLIER, to_code_points

# Appended to a serialised model, this protobuf field switches its normaliser off: no character map, no dummy
# prefix and no removal of white space.
_IDENTITY_NORMALISER_SPEC = b"\x1a\x06\x12\x00\x18\x00\x20\x00"

_NUM_CODE_POINTS = 0x110000
_SEARCH_BATCH_CHARS = 60_000
_MAX_CACHE_BYTES = 12 << 20
_MEMO_BITS = 21


@dataclass(frozen=True)
class PieceLattice:
    """What tasks need of a model, as plain arrays; the slower lookups are built there on first use.

    Attributes:
        pieces: the id of each piece that may be an edge. A character without one is an edge with id `unknown`.
        symbol_of: a small number for each code point that occurs in a piece, and 0 for all others.
        trie: entry n is node n + 1, given as its parent times `symbol_count` plus its symbol.
        byte_ids: the ids of the 256 bytes, which spell unknown characters; empty if the model has none.
    """

    model: bytes
    is_bpe: bool
    unknown: int
    pieces: dict[str, int]
    scores: np.ndarray
    lengths: np.ndarray
    symbol_of: np.ndarray
    symbol_count: int
    trie: np.ndarray
    piece_at_node: np.ndarray
    byte_ids: np.ndarray

    @classmethod
    def from_model(cls, model: bytes) -> Self:
        """Index a serialised unigram or BPE model."""
        plain = SentencePieceProcessor(model_proto=model + _IDENTITY_NORMALISER_SPEC)
        ids = range(plain.get_piece_size())
        unknown = plain.unk_id()
        is_bpe = not _supports_nbest(plain)
        special = plain.is_control, plain.is_unknown, plain.is_byte, plain.is_unused
        pieces = {
            plain.id_to_piece(piece): piece
            for piece in ids
            if not any(test(piece) for test in special)
        }
        if is_bpe:
            pieces = {
                text: piece
                for text, piece in pieces.items()
                if plain.encode(text) == [piece]
            }

        scores = np.array([plain.get_score(piece) for piece in ids])
        lengths = np.ones(len(ids), np.int32)
        scores[unknown] = scores[list(pieces.values())].min() - 10
        lengths[list(pieces.values())] = [len(text) for text in pieces]
        alphabet = np.unique(to_code_points("".join(pieces)))
        symbol_of = np.zeros(_NUM_CODE_POINTS, np.uint16)
        symbol_of[alphabet] = np.arange(1, len(alphabet) + 1)
        prefixes = sorted(
            {text[:end] for text in pieces for end in range(len(text) + 1)}
        )
        node_of = {prefix: node for node, prefix in enumerate(prefixes)}
        symbols = len(alphabet) + 1
        trie = np.array(
            [
                node_of[prefix[:-1]] * symbols + int(symbol_of[ord(prefix[-1])])
                for prefix in prefixes[1:]
            ]
        )
        at_node = np.array([pieces.get(prefix, -1) for prefix in prefixes], np.int32)
        byte_ids = np.array(
            sorted(filter(plain.is_byte, ids), key=plain.id_to_piece), np.int32
        )
        return cls(
            model,
            is_bpe,
            unknown,
            pieces,
            scores,
            lengths,
            symbol_of,
            symbols,
            trie,
            at_node,
            byte_ids,
        )

    @cached_property
    def longest(self) -> int:
        """The most characters in a piece."""
        return int(self.lengths.max())

    def normalise(self, text: str | None) -> str:
        """Apply the model's normaliser, which also turns spaces into its word marker."""
        return self._processor.normalize(text or "")

    def encode(self, texts: Sequence[str]) -> pa.ListArray:
        """The ids on the best path through each normalised text.

        All paths meet between two characters that no piece joins. The stretches between such cuts, mostly words,
        are therefore independent, and each distinct one is searched once.
        """
        points = to_code_points("".join(texts))
        text_starts = counts_to_offsets([len(text) for text in texts])
        is_cut = np.ones(len(points) + 1, bool)
        is_cut[1:-1] = self._cuts(points)
        is_cut[text_starts] = True
        cuts = np.flatnonzero(is_cut)
        buffers = [None, pa.py_buffer(cuts * points.itemsize), pa.py_buffer(points)]
        stretches = pa.Array.from_buffers(
            pa.large_binary(), len(cuts) - 1, buffers
        ).dictionary_encode()
        spelled = self._paths(stretches.dictionary).take(stretches.indices)
        return pa.ListArray.from_arrays(
            spelled.offsets.take(np.searchsorted(cuts, text_starts)), spelled.values
        )

    def _paths(self, stretches: pa.Array) -> pa.ListArray:
        """The best path through each of some distinct stretches. A task remembers a bounded number of them."""
        known, paths = self._searched.values()
        if known.nbytes > _MAX_CACHE_BYTES:
            known, paths = known[:0], paths[:0]
        merged = pa.concat_arrays([known, stretches]).dictionary_encode()
        _, borders, data = merged.dictionary.buffers()
        points = np.frombuffer(data, np.uint32)
        borders = np.frombuffer(borders, np.int64) // 4
        starts = borders[len(known) : -1]
        sizes = np.diff(borders[len(known) :])
        new = [
            self._backtrace(points, starts[run], sizes[run])
            for run in slice_by_size(sizes, _SEARCH_BATCH_CHARS)
        ]
        self._searched.update(
            stretches=merged.dictionary, paths=pa.concat_arrays([paths, *new])
        )
        return self._searched["paths"].take(merged.indices[len(known) :])

    def transfer(
        self, window: str, left: int, right: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """The transfer matrix of the chunk `window[left:right]`, and how far each exit state overhangs it.

        A state is a piece that covers the last character before a boundary, so the window needs `longest` more
        characters on either side unless the text ends there. What lies between the chunk's first and last cut adds
        the same to every path, and is left out.
        """
        points = to_code_points(window)
        _, entry_ends, entry_pieces = self._states(window, left)
        exit_starts, exit_ends, exit_pieces = self._states(window, right)
        overhangs = exit_ends - right
        cuts = left + 1 + np.flatnonzero(self._cuts(points[left:right]))
        if len(cuts):
            filler = np.argmin(self.symbol_of[:0xD800], keepdims=True)
            points = np.concatenate([points[: cuts[0]], filler, points[cuts[-1] :]])
            exit_starts = exit_starts - len(window) + len(points)
            right = right - len(window) + len(points)

        matrix = np.full((len(entry_ends), len(exit_starts)), -np.inf)
        sizes = right - entry_ends
        for run in slice_by_size(sizes, _SEARCH_BATCH_CHARS):
            origins, score, last = self._search(
                points, entry_ends[run], sizes[run], entry_pieces[run]
            )
            entry, state = np.nonzero(exit_starts >= entry_ends[run, None])
            node = origins[entry] + exit_starts[state] - entry_ends[run][entry]
            matrix[run.start + entry, state] = score[node] + self._edge_scores(
                last[node], exit_pieces[state]
            )
        return matrix, overhangs

    def _states(self, window: str, boundary: int) -> np.ndarray:
        """The starts, ends and ids of the pieces at a boundary; at either end of the text, one empty piece."""
        if boundary in (0, len(window)):
            return np.array([[boundary], [boundary], [self.unknown]])
        spans = (
            (start, end, self.pieces.get(window[start:end], self.unknown))
            for start in range(max(0, boundary - self.longest), boundary)
            for end in range(boundary, min(len(window), start + self.longest) + 1)
        )
        return np.array(
            [
                (start, end, piece)
                for start, end, piece in spans
                if self.lengths[piece] == end - start
            ]
        ).T

    def _search(
        self,
        points: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
        before: np.ndarray | int,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run Viterbi's forward pass over stretches of `points` in step, each after the piece `before`.

        Return each stretch's first node, and for each node the best score and the last piece of that path.
        """
        origins = counts_to_offsets(sizes + 1)
        stretch, column = expand_ranges(np.zeros_like(sizes), sizes)
        symbols, columns = np.zeros((2, origins[-1]), np.int32)
        nodes = origins[stretch] + column
        symbols[nodes], columns[nodes + 1] = (
            self.symbol_of[points[starts[stretch] + column]],
            column,
        )

        source, piece = self._edges(symbols, nodes)
        target = source + self.lengths[piece]
        by_column = np.argsort(
            columns[target].astype(np.min_scalar_type(sizes.max())), kind="stable"
        )
        score = np.full(len(symbols), -np.inf)
        last = np.full(len(symbols), self.unknown, np.int32)
        score[origins[:-1]], last[origins[:-1]] = 0, before
        for first, after in pairwise(counts_to_offsets(np.bincount(columns[target]))):
            start, end, step = (
                own.take(by_column[first:after]) for own in (source, target, piece)
            )
            reached = score[start] + self._edge_scores(last[start], step)
            np.maximum.at(score, end, reached)
            won = np.flatnonzero(reached == score[end])
            last[end[won]] = step[won]
        return origins, score, last

    def _edges(
        self, symbols: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Walk down the trie from all starts at once; return where each piece found starts, shortest first."""
        sources = []
        pieces = []
        node = np.zeros(len(starts), np.int64)
        for depth in range(self.longest):
            node = (
                self._trie_index.get_indexer(
                    node * self.symbol_count + symbols[starts + depth]
                )
                + 1
            )
            piece = self.piece_at_node[node]
            if depth == 0:
                piece[piece < 0] = self.unknown
            sources.append(starts[piece >= 0])
            pieces.append(piece[piece >= 0])
            starts, node = starts[node > 0], node[node > 0]
            if not len(starts):
                break
        return np.concatenate(sources), np.concatenate(pieces)

    def _backtrace(
        self, points: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> pa.ListArray:
        origins, score, last = self._search(points, starts, sizes, self.unknown)
        on_path = np.zeros(len(last), bool)
        node = origins[1:] - 1
        origin = origins[:-1]
        if not np.isfinite(score[node]).all():
            raise ValueError("The model is neither a unigram nor a plain BPE model.")
        while len(node):
            on_path[node] = True
            node = node - self.lengths[last[node]]
            node, origin = node[node > origin], origin[node > origin]
        ends = np.flatnonzero(on_path)
        ids = last[ends]
        stretch = np.searchsorted(origins, ends) - 1
        if len(self.byte_ids):
            unknown = ids == self.unknown
            characters = points[
                (ends - 1 - origins[stretch] + starts[stretch])[unknown]
            ]
            repeats = np.ones(len(ids), np.int64)
            repeats[unknown] += np.searchsorted(
                [0x80, 0x800, 0x10000], characters, "right"
            )
            ids = np.repeat(ids, repeats)
            stretch = np.repeat(stretch, repeats)
            spelling = characters.tobytes().decode("utf-32-le").encode()
            ids[ids == self.unknown] = self.byte_ids[np.frombuffer(spelling, np.uint8)]
        return to_list_array(np.bincount(stretch, minlength=len(sizes)), ids)

    def _edge_scores(self, before: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        """For BPE, the model is asked about each pair of neighbours once, and a table of fixed size remembers."""
        if not self.is_bpe:
            return self.scores[pieces]
        pairs = before.astype(np.int64) * len(self.scores) + pieces
        slots = (
            pairs.view(np.uint64) * HASH_MULTIPLIER >> np.uint64(64 - _MEMO_BITS)
        ).view(np.int64)
        answers = self._memo[slots]
        missing = np.flatnonzero(answers >> 1 != pairs)
        if len(missing):
            new, places = np.unique(pairs[missing], return_inverse=True)
            self._memo[slots[missing]] = answers[missing] = (
                2 * new + self._stay_apart(new)
            )[places]
        return np.where(answers & 1, 0.0, -np.inf)

    def _stay_apart(self, pairs: np.ndarray) -> np.ndarray:
        neighbours = np.stack(np.divmod(pairs, len(self.scores)), axis=1).tolist()
        joined = [
            self._spellings[first] + self._spellings[second]
            for first, second in neighbours
        ]
        encoded = map(self._plain_processor.encode, joined)
        return np.array(
            [
                ids == pair or self.unknown in pair
                for ids, pair in zip(encoded, neighbours, strict=True)
            ]
        )

    def _cuts(self, points: np.ndarray) -> np.ndarray:
        symbols = self.symbol_of.take(points)
        return ~self._joinable.take(
            symbols[:-1].astype(np.int64) * self.symbol_count + symbols[1:]
        )

    @cached_property
    def _joinable(self) -> np.ndarray:
        """For each two symbols, whether some piece has them side by side."""
        parent, symbol = np.divmod(self.trie, self.symbol_count)
        joinable = np.zeros(self.symbol_count**2, bool)
        joinable[
            symbol[parent[parent > 0] - 1] * self.symbol_count + symbol[parent > 0]
        ] = True
        return joinable

    @cached_property
    def _trie_index(self) -> pd.Index:
        return pd.Index(self.trie)

    @cached_property
    def _searched(self) -> dict[str, pa.Array]:
        return {
            "stretches": pa.array([], pa.large_binary()),
            "paths": pa.array([], pa.list_(pa.int32())),
        }

    @cached_property
    def _memo(self) -> np.ndarray:
        return np.full(1 << _MEMO_BITS, -1, np.int64)

    @cached_property
    def _spellings(self) -> dict[int, str]:
        return {piece: text for text, piece in self.pieces.items()} | {self.unknown: ""}

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.model)

    @cached_property
    def _plain_processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(
            model_proto=self.model + _IDENTITY_NORMALISER_SPEC
        )


def _supports_nbest(processor: SentencePieceProcessor) -> bool:
    """Only a unigram model can list its best segmentations."""
    try:
        processor.nbest_encode("a", nbest_size=1)
    except RuntimeError:
        return False
    return True
