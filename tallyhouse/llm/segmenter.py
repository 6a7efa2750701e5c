"""Single-pass SentencePiece segmentation using an Aho-Corasick automaton over the vocabulary.

At each character, the automaton's output links list the pieces that end there, and each one is a
candidate for the best score of the current prefix. For a unigram model this is the Viterbi
algorithm. A BPE model adds a transition constraint: two pieces may be adjacent only if BPE would
not merge across their boundary. Exactly one path satisfies it: the BPE encoding of the full text.
"""

import math
from collections import deque

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from tallyhouse.llm.arrays import sizes_to_offsets
from tallyhouse.llm.caches import BoundedCache, WordTokenCache
from tallyhouse.llm.words import get_utf8_buffers

# The character SentencePiece uses to represent a space.
SPACE = "▁"

# An out-of-vocabulary character scores this much below the lowest piece score, as in SentencePiece.
_UNKNOWN_PENALTY = 10.0
_UNKNOWN = -1
_PAIR_CACHE_SIZE = 600_000


def get_text_piece_ids(model: SentencePieceProcessor) -> dict[str, int]:
    """Map pieces that can match text to ids, excluding control, unknown, byte and unused pieces."""
    special_checks = model.is_control, model.is_unknown, model.is_byte, model.is_unused
    ids = (
        i
        for i in range(model.get_piece_size())
        if not any(check(i) for check in special_checks)
    )
    return {model.id_to_piece(i): i for i in ids}


class Automaton:
    """Aho-Corasick automaton whose states are piece prefixes; state 0 is the empty prefix.

    ``fallback`` holds failure links: each state's longest proper suffix that is also a state.
    ``outputs`` holds flattened output links: the ``(length, id)`` of every piece that is a suffix
    of the state, longest first.
    """

    def __init__(self, pieces: dict[str, int]):
        self.moves: list[dict[str, int]] = [{}]
        self.outputs: list[tuple[tuple[int, int], ...]] = [()]
        for piece, piece_id in pieces.items():
            state = 0
            for character in piece:
                state = self.moves[state].setdefault(character, len(self.moves))
                if state == len(self.moves):
                    self.moves.append({})
                    self.outputs.append(())
            self.outputs[state] = ((len(piece), piece_id),)

        self.fallback = [0] * len(self.moves)
        queue = deque(self.moves[0].values())
        while queue:
            state = queue.popleft()
            self.outputs[state] += self.outputs[self.fallback[state]]
            for character, child in self.moves[state].items():
                self.fallback[child] = self.step(self.fallback[state], character)
                queue.append(child)

    def step(self, state: int, character: str) -> int:
        while state and character not in self.moves[state]:
            state = self.fallback[state]
        return self.moves[state].get(character, 0)


class Segmenter:
    """Unigram and BPE encoder. Uses SentencePiece only to load the model and normalize text."""

    def __init__(self, model_proto: bytes):
        self.model = model = SentencePieceProcessor(model_proto=model_proto)
        self._ids = get_text_piece_ids(model)
        self._pieces = {piece_id: piece for piece, piece_id in self._ids.items()}
        self._scores = [model.get_score(i) for i in range(model.get_piece_size())]
        self._unknown_score = min(self._scores) - _UNKNOWN_PENALTY
        self._automaton = Automaton(self._ids)
        self._byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        self._has_bytes = model.is_byte(self._byte_ids[0])
        self._is_unigram = _is_unigram(model)

        has_multiword_pieces = any(SPACE in piece.lstrip(SPACE) for piece in self._ids)
        self._splits_at_spaces = SPACE in self._ids and not has_multiword_pieces
        self._words = WordTokenCache(self._encode_word)
        self._pairs = BoundedCache(self._stay_apart, _PAIR_CACHE_SIZE)
        self._histories = BoundedCache(self._merge_history, len(self._scores))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text to token ids, preserving nulls."""
        normalized = map(self.model.normalize, texts.fill_null("").to_pylist())
        content, text_starts = get_utf8_buffers(pa.array(normalized, pa.string()))
        bounds = self._word_bounds(content, text_starts)
        ids, sizes = self._words.of(content, bounds[:-1], bounds[1:])
        offsets = sizes_to_offsets(sizes)[np.searchsorted(bounds, text_starts)]
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), ids, mask=texts.is_null()
        )

    def _word_bounds(self, content: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
        """Return the byte offsets no piece can cross: the start of each text or run of spaces."""
        is_boundary = np.zeros(len(content) + 1, bool)
        if self._splits_at_spaces:
            a, b, c = SPACE.encode()
            spaces = np.flatnonzero(
                (content[:-2] == a) & (content[1:-1] == b) & (content[2:] == c)
            )
            is_boundary[spaces] = True
            is_boundary[spaces + 3] = False
        is_boundary[text_starts] = True
        return np.flatnonzero(is_boundary)

    def _encode_word(self, word: str) -> list[int]:
        last_ids, ids, end = self._viterbi(word), [], len(word)
        while end:
            if last_ids[end] != _UNKNOWN:
                ids.append(last_ids[end])
                end -= len(self._pieces[last_ids[end]])
                continue
            end -= 1
            if self._has_bytes:
                ids.extend(
                    self._byte_ids[byte] for byte in reversed(word[end].encode())
                )
            elif ids[-1:] != [self.model.unk_id()]:
                ids.append(self.model.unk_id())
        return ids[::-1]

    def _viterbi(self, word: str) -> list[int]:
        """Return the last piece id of each prefix's best segmentation, indexed by prefix length."""
        automaton = self._automaton
        scores = self._scores
        pair_cache = self._pairs
        transitions = automaton.moves
        outputs = automaton.outputs
        is_unigram = self._is_unigram
        prefix_scores = [0.0]
        last_ids = [_UNKNOWN]
        state = 0
        vocab_size = len(scores)
        for character in word:
            state = transitions[state].get(character) or automaton.step(
                state, character
            )
            best_score = prefix_scores[-1] + self._unknown_score
            best_id = _UNKNOWN
            for length, piece_id in outputs[state]:
                if is_unigram:
                    if prefix_scores[-length] + scores[piece_id] > best_score:
                        best_score = prefix_scores[-length] + scores[piece_id]
                        best_id = piece_id
                elif pair_cache[last_ids[-length] * vocab_size + piece_id]:
                    best_score = prefix_scores[-length] + scores[piece_id]
                    best_id = piece_id
                    break
            prefix_scores.append(best_score)
            last_ids.append(best_id)
        return last_ids

    def _merge_history(self, piece_id: int) -> list[tuple[float, str, str]] | None:
        """Return the score of each BPE merge in a piece, with the first and last symbol before it.

        Returns None if merging the piece's characters does not produce the piece.
        """
        symbols = list(self._pieces[piece_id])
        history = []
        while len(symbols) > 1:
            scores = [self._merge_score(a + b) for a, b in zip(symbols, symbols[1:])]
            if max(scores) == -math.inf:
                return None
            history.append((max(scores), symbols[0], symbols[-1]))
            merge_idx = scores.index(max(scores))
            symbols[merge_idx : merge_idx + 2] = [
                symbols[merge_idx] + symbols[merge_idx + 1]
            ]
        return [*history, (-math.inf, symbols[0], symbols[0])]

    def _merge_score(self, text: str) -> float:
        return self._scores[self._ids[text]] if text in self._ids else -math.inf

    def _stay_apart(self, pair_key: int) -> bool:
        """Return whether BPE builds both adjacent pieces without merging across their boundary."""
        left_id, right_id = divmod(pair_key, len(self._scores))
        right_history = self._histories[right_id]
        if right_history is None or left_id == _UNKNOWN:
            return right_history is not None
        left_history = self._histories[left_id]
        i = 0
        j = 0
        while True:
            (left_score, _, tail), (right_score, head, _) = (
                left_history[i],
                right_history[j],
            )
            boundary_score = self._merge_score(tail + head)
            # Break ties in favor of the leftmost merge.
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == -math.inf:
                return True
            i, j = (i + 1, j) if left_score >= right_score else (i, j + 1)


def _is_unigram(model: SentencePieceProcessor) -> bool:
    """Detect a unigram model by its n-best support, as SentencePiece does not expose the type."""
    try:
        model.nbest_encode("a", nbest_size=2)
    except RuntimeError:
        return False
    return True
