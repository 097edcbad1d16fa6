"""Probability of words as the sum over all their segmentations into vocabulary pieces."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from tokenizers import Tokenizer

from denialkit.llm.words import Words

_BASE = np.uint64(0x9E3779B97F4A7C15)
_END = np.uint64(0xD1B54A32D192ED03)
_SPREAD = np.uint64(0xBF58476D1CE4E5B9)
_SLOT = np.uint64(44)  # 20 bits are left
_LOWER = np.arange(256, dtype=np.uint64) + np.uint64(1)
_LOWER[65:91] = _LOWER[97:123]


def vocabulary(path: str) -> list[tuple[bytes, bool]]:
    """Pieces of a byte-level vocabulary with word ends, by rank: bytes, and whether the
    piece ends a word."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    tokenizer = Tokenizer.from_file(path)
    special = {t.content for t in tokenizer.get_added_tokens_decoder().values()}
    pieces = []
    for token, _ in sorted(tokenizer.get_vocab().items(), key=lambda x: x[1]):
        if token not in special:
            ends = token.endswith("</w>")
            pieces.append((bytes(byte_of[c] for c in token.removesuffix("</w>")), ends))
    return pieces


def rank_scores(n: int) -> np.ndarray:
    """Log probabilities that fall with a piece's rank in the vocabulary."""
    weight = 1 / (np.arange(n) + 10.0)
    return np.log(weight / weight.sum())


class Lattice:
    """All segmentations of words into pieces; ``scores`` are the pieces' log probabilities."""

    def __init__(self, pieces: list[tuple[bytes, bool]], scores: np.ndarray):
        keys = []
        for piece, ends in pieces:
            key = 0
            for b in piece:
                key = key * int(_BASE) + b + 1
            keys.append((key + ends * int(_END)) * int(_SPREAD) & (1 << 64) - 1)
        self.key = np.array(keys, dtype=np.uint64)
        self.scores = scores
        self.longest = max(len(piece) for piece, _ in pieces)
        # A hash table: the first piece of each slot, and for each piece the next one there.
        slot = (self.key >> _SLOT).astype(np.int64)
        order = np.argsort(slot, kind="stable")
        follows = np.append(slot[order][1:] == slot[order][:-1], False)
        self.next = np.full(len(keys), -1, dtype=np.int32)
        self.next[order[follows]] = order[1:][follows[:-1]]
        self.head = np.full(1 << 20, -1, dtype=np.int32)
        self.head[slot[order[::-1]]] = order[::-1]

    def _edges(self, text: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Pieces at ``i:j`` in words of one length, a row of ``text`` per position:
        positions, word numbers, piece numbers."""
        length = len(text)
        for i in range(length):
            key = np.zeros(text.shape[1], dtype=np.uint64)
            for j in range(i + 1, min(length, i + self.longest) + 1):
                key = key * _BASE + text[j - 1]
                full = (key + _END if j == length else key) * _SPREAD
                at = self.head[(full >> _SLOT).astype(np.int64)]
                word = np.flatnonzero(at >= 0)
                at, full = at[word], full[word]
                other = np.flatnonzero(self.key[at] != full)
                while len(other):
                    at[other] = self.next[at[other]]
                    other = other[at[other] >= 0]
                    other = other[self.key[at[other]] != full[other]]
                use = at >= 0
                if use.any():
                    yield i, j, word[use], at[use]

    def _by_length(self, words: Words, which: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        size = (words.end - words.start)[which]
        order = np.argsort(size, kind="stable")
        for part in np.split(order, np.flatnonzero(np.diff(size[order])) + 1) if len(which) else ():
            step = max(1, (1 << 20) // int(size[part[0]]))
            for i in range(0, len(part), step):
                some = part[i:i + step]
                spot = words.start[which[some]] + np.arange(size[some[0]])[:, None]
                yield some, _LOWER[words.data[spot]]

    def score_words(self, words: Words, which: np.ndarray) -> np.ndarray:
        """Natural log of each word's probability: the forward recursion in log space."""
        out = np.empty(len(which))
        for some, text in self._by_length(words, which):
            ahead = np.full((len(text) + 1, text.shape[1]), -np.inf)
            ahead[0] = 0
            for i, j, word, at in self._edges(text):
                ahead[j, word] = np.logaddexp(ahead[j, word], ahead[i, word] + self.scores[at])
            out[some] = ahead[-1]
        return out

    def expected_pieces(self, words: Words, which: np.ndarray, times: np.ndarray) -> np.ndarray:
        """How often each piece is used, over all segmentations by their probability, if
        each word occurs ``times``."""
        total = np.zeros(len(self.key))
        for some, text in self._by_length(words, which):
            edges = list(self._edges(text))
            ahead = np.full((len(text) + 1, text.shape[1]), -np.inf)
            behind = ahead.copy()
            ahead[0] = behind[-1] = 0
            for i, j, word, at in edges:
                ahead[j, word] = np.logaddexp(ahead[j, word], ahead[i, word] + self.scores[at])
            for i, j, word, at in reversed(edges):
                behind[i, word] = np.logaddexp(behind[i, word], behind[j, word] + self.scores[at])
            for i, j, word, at in edges:
                share = np.exp(ahead[i, word] + self.scores[at] + behind[j, word] - ahead[-1, word])
                total += np.bincount(at, share * times[some][word], len(total))
        return total
