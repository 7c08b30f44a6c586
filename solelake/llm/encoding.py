"""Token ids of whole texts, for tokenizers that drop white space between words."""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from solelake.llm.words import dictionary_of, split_words

END_ID = 1


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Encodes texts word by word and remembers the ids of up to ``max_words`` words.

    Gives exactly the ids that the tokenizer gives for the whole text
    (``add_special_tokens=False``) as long as it drops white space and never
    joins what white space, or a full stop or comma after a letter, separates.
    New words are encoded many at a time, divided by a mark that has an id of
    its own; words that contain the mark are encoded alone.
    """

    MARK = "|"
    WORDS_PER_TEXT = 200

    def __init__(self, path: str, max_words: int = 250_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.size = self.tokenizer.get_vocab_size()
        self.max_words = max_words
        self.known: dict[str, bytes] = {}
        (self.mark_id,) = self._ids(self.MARK)

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _learn(self, words: list[str]) -> None:
        plain = [w for w in words if self.MARK not in w]
        step = self.WORDS_PER_TEXT
        joined = [" ".join(f"{w} {self.MARK}" for w in plain[i:i + step]) for i in range(0, len(plain), step)]
        if joined:
            encoded = self.tokenizer.encode_batch_fast(joined, add_special_tokens=False)
            ids = np.concatenate([np.array(e.ids, "<u4") for e in encoded])
            ends = np.flatnonzero(ids == self.mark_id).tolist()
            data, begin = ids.tobytes(), 0
            for word, end in zip(plain, ends, strict=True):
                self.known[word] = data[4 * begin:4 * end]
                begin = end + 1
        for word in words:
            if self.MARK in word:
                self.known[word] = np.array(self._ids(word), "<u4").tobytes()

    def encode(self, texts: pa.Array, end_id: int | None = END_ID) -> tuple[np.ndarray, np.ndarray]:
        """(ids, bounds): text i has ``ids[bounds[i]:bounds[i + 1]]``, with ``end_id`` last. Null counts as empty."""
        texts = texts.fill_null("") if texts.null_count else texts
        if not pc.any(pc.match_substring(texts, "<|")).as_py():  # else upper-case look-alikes of special tokens count
            texts = pc.replace_substring_regex(pc.ascii_lower(texts), r"([a-z])([.,])", r"\1 \2")
        words, bounds = split_words(texts)
        distinct, codes = dictionary_of(words)
        if len(self.known) > self.max_words:  # keep what these texts use, which has the frequent words
            self.known = {w: self.known[w] for w in distinct if w in self.known}
        known = self.known
        new = [w for w in distinct if w not in known]
        if new:
            self._learn(new)
        found = pa.array([known[w] for w in distinct], pa.large_binary()).take(pa.array(codes))
        if len(found):
            at = np.frombuffer(found.buffers()[1], np.int64)[:len(found) + 1] // 4
            ids, bounds = np.frombuffer(found.buffers()[2] or b"", "<u4")[:at[-1]], at[bounds]
        else:
            ids, bounds = np.empty(0, "<u4"), np.zeros(len(bounds), np.int64)
        if end_id is None:
            return ids, bounds
        bounds = bounds + np.arange(len(bounds))
        out = np.empty(len(ids) + len(texts), "<u4")
        own = np.ones(len(out), bool)
        own[bounds[1:] - 1] = False
        out[own] = ids
        out[~own] = end_id
        return out, bounds


@lru_cache(maxsize=1)
def encoder(path: str) -> TextEncoder:
    """The encoder of this Python process, so that later tasks know the words of earlier ones."""
    return TextEncoder(path)
