"""Token ids of whole texts, with each distinct word tokenized once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from denialkit.llm.words import find_words

# Words remembered between batches of a Python worker; beyond it the memory starts anew.
KNOWN_WORDS = 2_000_000
WORDS_A_CALL = 100_000
_ENCODERS: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """The worker's encoder for a tokenizer file, kept between tasks."""
    if path not in _ENCODERS:
        _ENCODERS[path] = WordEncoder(path)
    return _ENCODERS[path]


class WordEncoder:
    """Encodes texts with a tokenizer that drops white space, where a text's ids are
    those of its words in turn."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        if self._plain(["aa bb"])[0] != sum(self._plain(["aa", "bb"]), []):
            raise ValueError(f"{path}: a word's ids depend on the words around it")
        marks = self.tokenizer.get_added_tokens_decoder()
        self.mark = min(marks) if marks else None
        self.mark_text = marks[self.mark].content.encode() if marks else b""
        self._forget()

    def _plain(self, texts: list[str]) -> list[list[int]]:
        return [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _forget(self) -> None:
        self.keys = np.zeros(0, dtype=np.uint64)
        self.at = np.zeros(0, dtype=np.int64)
        self.size = np.zeros(0, dtype=np.int64)
        self.ids = np.zeros(0, dtype=np.uint32)

    def _encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and how many each has."""
        ids, sizes = [], []
        for i in range(0, len(words), WORDS_A_CALL):
            part = words[i:i + WORDS_A_CALL]
            if self.mark is not None:
                # One long text, with a special token between the words, is faster.
                joined = np.array(self._plain([self.mark_text.join(part).decode()])[0], dtype=np.uint32)
                cut = np.flatnonzero(joined == self.mark)
                if len(cut) == len(part) - 1:
                    sizes.append(np.diff(np.concatenate([[-1], cut, [len(joined)]])) - 1)
                    ids.append(np.delete(joined, cut))
                    continue
            lists = self._plain([w.decode() for w in part])
            sizes.append(np.array([len(x) for x in lists], dtype=np.int64))
            ids.append(np.array([y for x in lists for y in x], dtype=np.uint32))
        return np.concatenate(ids), np.concatenate(sizes)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's ids begin (one more at the end)."""
        words = find_words(texts)
        keys, first, word = np.unique(words.key, return_index=True, return_inverse=True)
        spot = np.searchsorted(self.keys, keys)
        new = np.ones(len(keys), dtype=bool)
        inside = spot < len(self.keys)
        new[inside] = self.keys[spot[inside]] != keys[inside]
        if new.any():
            if len(self.keys) + new.sum() > KNOWN_WORDS:
                self._forget()
                new[:] = True
            raw = words.data.tobytes()
            at = first[new]
            ids, size = self._encode_words([raw[a:b] for a, b in zip(words.start[at].tolist(), words.end[at].tolist())])
            where = np.searchsorted(self.keys, keys[new])
            begin = len(self.ids) + np.cumsum(size) - size
            self.keys = np.insert(self.keys, where, keys[new])
            self.at = np.insert(self.at, where, begin)
            self.size = np.insert(self.size, where, size)
            self.ids = np.concatenate([self.ids, ids])
        spot = np.searchsorted(self.keys, keys)[word]
        size = self.size[spot]
        ends = np.append(0, np.cumsum(size))
        from_ = np.repeat(self.at[spot] - ends[:-1], size) + np.arange(ends[-1])
        return self.ids[from_], ends[words.first]
