"""Linear-time BPE encoding using a table of the last token of each prefix.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is compatible:
encoding the pair's concatenated text yields the same two tokens (van Antwerpen and Neubeck, 2024).
Each prefix of a text therefore has exactly one valid last token. An Aho-Corasick automaton lists
the pieces ending at that position, and the valid one is compatible with the last token of the
preceding prefix. Once the table is filled, the encoding is recovered by backtracking from the end.

Pieces never cross a word boundary, so encoding is vectorised over a chunk's distinct words,
one byte position at a time.
"""

import math
from collections.abc import Callable
from dataclasses import replace
from itertools import pairwise

import numpy as np

from kerbstone.llm.arrays import ODD_MULTIPLIER
from kerbstone.llm.piece_model import PieceModel

_NONE = -1
_CACHE_BITS = 21
# Longer words are rare, and vectorising over only a few words is slower than a scalar loop.
_MAX_VECTORISED_BYTES = 256


class PrefixTable:
    """BPE word encoder. State transitions and compatibility checks are computed lazily."""

    def __init__(self, model: PieceModel):
        self.byte_ids = np.array(model.byte_ids, np.int32)
        self.lengths = np.array([len(surface) for surface in model.surfaces], np.int64)
        piece_ids = {model.surfaces[piece_id]: piece_id for piece_id in model.scores}

        def find_longest_match(text: bytes) -> int:
            while text and text not in piece_ids:
                text = text[1:]
            return piece_ids.get(text, _NONE)

        # A state is the longest suffix of the input so far that is a prefix of some piece.
        prefixes = sorted(
            {piece[:size] for piece in piece_ids for size in range(len(piece) + 1)}
        )
        states = {prefix: state for state, prefix in enumerate(prefixes)}

        def transition(state: int, byte: int) -> int:
            text = prefixes[state] + bytes([byte])
            while text not in states:
                text = text[1:]
            return states[text]

        self.longest_match = np.array(
            [find_longest_match(prefix) for prefix in prefixes], np.int32
        )
        self.next_match = np.array(
            [find_longest_match(s[1:]) for s in model.surfaces], np.int32
        )
        self.transition = _PairCache(transition)
        self.compatible = _PairCache(_Merges(model).compatible)

    def encode(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-empty words given as UTF-8 bytes, returning token ids and per-word offsets."""
        # A position where no piece ends is part of an unknown character and uses byte fallback.
        last_ids = self.byte_ids[data]
        is_token_end = np.zeros(len(data), bool)
        starts, ends = offsets[:-1], offsets[1:]
        is_short = ends - starts <= _MAX_VECTORISED_BYTES
        self._fill(data, last_ids, starts[is_short], ends[is_short])
        self._walk_back(last_ids, is_token_end, starts[is_short], ends[is_short])
        for span in map(slice, starts[~is_short], ends[~is_short]):
            self._encode_long(data[span], last_ids[span], is_token_end[span])
        token_ends = np.flatnonzero(is_token_end)
        return last_ids[token_ends], np.searchsorted(token_ends, offsets)

    def _fill(
        self, data: np.ndarray, last_ids: np.ndarray, pos: np.ndarray, ends: np.ndarray
    ) -> None:
        state = np.zeros(len(pos), np.int32)
        prefix_len = 1
        while len(pos):
            state = self.transition(state, data[pos])
            match_pos, token = pos, self.longest_match[state]
            while (pending := token != _NONE).any():
                match_pos = match_pos[pending]
                token = token[pending]
                length = self.lengths[token]
                valid = length == prefix_len
                inner = np.flatnonzero(~valid)
                valid[inner] = self.compatible(
                    last_ids[(match_pos - length)[inner]], token[inner]
                )
                last_ids[match_pos[valid]] = token[valid]
                token = np.where(valid, _NONE, self.next_match[token])
            active = pos + 1 < ends
            pos = pos[active] + 1
            ends = ends[active]
            state = state[active]
            prefix_len = prefix_len + 1

    def _walk_back(
        self,
        last_ids: np.ndarray,
        is_token_end: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> None:
        pos = ends - 1
        while len(pos):
            is_token_end[pos] = True
            pos = pos - self.lengths[last_ids[pos]]
            active = pos >= starts
            pos, starts = pos[active], starts[active]

    def _encode_long(
        self, word: np.ndarray, last_ids: np.ndarray, is_token_end: np.ndarray
    ) -> None:
        state = 0
        for pos, byte in enumerate(word.tobytes()):
            state = self.transition.one(state, byte)
            token = self.longest_match.item(state)
            while token != _NONE:
                prev_end = pos - self.lengths.item(token)
                if prev_end < 0 or self.compatible.one(last_ids.item(prev_end), token):
                    last_ids[pos] = token
                    break
                token = self.next_match.item(token)
        pos = len(word) - 1
        while pos >= 0:
            is_token_end[pos] = True
            pos -= self.lengths.item(last_ids.item(pos))


class _Merges:
    """The order in which BPE builds each piece from its characters."""

    def __init__(self, model: PieceModel):
        self.texts = {
            piece_id: model.surfaces[piece_id].decode() for piece_id in model.scores
        }
        self.scores = {
            self.texts[piece_id]: score for piece_id, score in model.scores.items()
        }
        self.histories: dict[int, list[tuple[str, str, float]]] = {}

    def compatible(self, left: int, right: int) -> bool:
        """Replay both merge histories and return True if no cross-boundary merge takes priority.

        The highest-scoring merge is applied first, with ties going to the leftmost.
        """
        if left not in self.texts:
            return True
        left_steps = iter(self.history(left))
        right_steps = iter(self.history(right))
        (_, tail, left_score), (head, _, right_score) = next(left_steps), next(
            right_steps
        )
        while True:
            boundary_score = self.scores.get(tail + head, -math.inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == -math.inf:
                return True
            if left_score >= right_score:
                _, tail, left_score = next(left_steps)
            else:
                head, _, right_score = next(right_steps)

    def history(self, piece_id: int) -> list[tuple[str, str, float]]:
        """Return (first symbol, last symbol, next merge score) for each merge step of a piece."""
        if piece_id not in self.histories:
            symbols, steps = list(self.texts[piece_id]), []
            while True:
                scores = [
                    self.scores.get(a + b, -math.inf) for a, b in pairwise(symbols)
                ]
                best_score = max(scores, default=-math.inf)
                steps.append((symbols[0], symbols[-1], best_score))
                if best_score == -math.inf:
                    break
                pos = scores.index(best_score)
                symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
            self.histories[piece_id] = steps
        return self.histories[piece_id]


def prune_unreachable_pieces(model: PieceModel) -> PieceModel:
    """Return a copy of the model without the pieces that no merge sequence produces.

    Raises ValueError if a piece spans words or contains a character that is not itself a piece.
    """
    merges = _Merges(model)
    if any(" " in text.lstrip(" ") for text in merges.scores):
        raise ValueError("Models whose pieces span several words are not supported")
    if not merges.scores.keys() >= set("".join(merges.scores)) | {" "}:
        raise ValueError("Every character of a piece must be a piece itself")
    scores = {
        piece_id: score
        for piece_id, score in model.scores.items()
        if merges.history(piece_id)[-1][0] == merges.texts[piece_id]
    }
    return replace(model, scores=scores)


class _PairCache:
    """Fixed-size memoisation cache for a function of two small integers, with vectorised lookup."""

    def __init__(self, function: Callable[[int, int], int]):
        self.function = function
        self.keys = np.full(2**_CACHE_BITS, -1, np.int64)
        self.values = np.zeros(2**_CACHE_BITS, np.int32)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        slots = (keys.view(np.uint64) * ODD_MULTIPLIER >> (64 - _CACHE_BITS)).view(
            np.int64
        )
        values = self.values[slots]
        misses = np.flatnonzero(self.keys[slots] != keys)
        if len(misses):
            new_keys, inverse = np.unique(keys[misses], return_inverse=True)
            computed = [self.function(*divmod(key, 2**32)) for key in new_keys.tolist()]
            values[misses] = np.array(computed, np.int32)[inverse]
            inserts = misses[np.unique(slots[misses], return_index=True)[1]]
            self.keys[slots[inserts]], self.values[slots[inserts]] = (
                keys[inserts],
                values[inserts],
            )
        return values

    def one(self, left: int, right: int) -> int:
        key = left << 32 | right
        slot = key * int(ODD_MULTIPLIER) % 2**64 >> (64 - _CACHE_BITS)
        if self.keys.item(slot) != key:
            self.keys[slot], self.values[slot] = key, self.function(left, right)
        return self.values.item(slot)
