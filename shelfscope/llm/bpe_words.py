"""Byte-level BPE encoding of many texts that remembers the words it has seen."""

from __future__ import annotations

import base64

import numpy as np

PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
REMEMBERED_WORDS = 100_000


class WordEncoder:
    """Encodes texts as little-endian unsigned 32-bit token ids.

    A single space between two other characters always begins a new piece of
    the split pattern, so the text can be encoded word by word, and a word that
    was met before is looked up. Texts with white space next to a space are
    encoded in one go. ``special_tokens`` hold for ``encoding`` alone.
    """

    def __init__(self, ranks: bytes, special_tokens: dict[str, int] | None = None):
        import tiktoken

        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=table,
                                          special_tokens=special_tokens or {})
        self.newline = self._whole("\n")
        self.known: dict[str, bytes | None] = {}

    def _whole(self, text: str) -> bytes:
        return np.array(self.encoding.encode_ordinary(text), np.uint32).tobytes()

    def _learn(self, words: set[str]):
        """Encode new words, those without white space all at once, on a line each."""
        simple = []
        for word in words:
            if len(word.split()) == 1 and not (word[0].isspace() or word[-1].isspace()):
                simple.append(word)
            else:
                unsafe = not word or word[0].isspace() or word[-1].isspace()
                self.known[word] = None if unsafe else self._whole(" " + word)
        if simple:
            ids = np.array(self.encoding.encode_ordinary("".join(f" {word}\n" for word in simple)), np.uint32)
            ends = np.flatnonzero(ids == np.frombuffer(self.newline, np.uint32)[0])
            data, start = ids.tobytes(), 0
            for word, end in zip(simple, (4 * ends).tolist()):
                self.known[word] = data[start:end]
                start = end + 4

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text."""
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        split = [text.split(" ") for text in texts]
        self._learn({word for words in split for word in words[1:]} - self.known.keys())
        encoded = []
        for text, words in zip(texts, split):
            first = words[0]
            ids = [self.known[word] for word in words[1:]]
            if None in ids or len(words) > 1 and (not first or first[-1].isspace()):
                encoded.append(self._whole(text))
            else:
                encoded.append(b"".join([self._whole(first), *ids]))
        return encoded
