"""SentencePiece encoding and decoding with a best-path search over an Aho-Corasick automaton.

The automaton holds all pieces of a vocabulary. One pass over a text reports, at
each position, the pieces that end there. Each of them continues the best path
to its own start, so the best score of every position is known once the pass
has gone by, and the path with the highest sum of piece scores is read from
the end.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfscope.llm.text_blocks import read_vocabulary, text_blocks

VOCABULARY = "piece_bpe_32k.model"
SPACE = "▁"        # stands for a space in pieces
WORD = re.compile(" *[^ ]+| +")
#: Longer words, as in texts without spaces, hardly come again.
REMEMBERED_WORDS, REMEMBERED_LENGTH = 300_000, 64
#: A character without a piece costs this much more than the worst piece.
UNKNOWN_PENALTY = 10.0


class PieceEncoder:
    """Pieces and scores of a SentencePiece model file, with both directions of the encoding.

    A path adds up scores, so they must be log probabilities. Files made by
    merging pairs hold merge ranks instead; with ``ranks`` these are taken as
    frequency ranks, and Zipf's law gives the probabilities.
    """

    def __init__(self, model: bytes, ranks: bool = True):
        import sentencepiece

        self.ranks = ranks
        self._read(sentencepiece.SentencePieceProcessor(model_proto=model))

    def _read(self, model):
        from ahocorasick import Automaton

        self.automaton = Automaton()
        self.byte_ids = [0] * 256
        self.texts = [b""] * model.get_piece_size()
        worst = 0.0
        pieces = []
        for number in range(model.get_piece_size()):
            piece = model.id_to_piece(number)
            if model.is_byte(number):
                self.byte_ids[int(piece[1:-1], 16)] = number
                self.texts[number] = bytes([int(piece[1:-1], 16)])
            elif not (model.is_control(number) or model.is_unknown(number) or model.is_unused(number)):
                score = model.get_score(number)
                if self.ranks:
                    score = -math.log(1 - score) - math.log(math.log(len(self.texts)))
                self.automaton.add_word(piece, (len(piece), score, number))
                self.texts[number] = piece.replace(SPACE, " ").encode()
                worst = min(worst, score)
                pieces.append(piece)
        self.automaton.make_automaton()
        self.unknown = worst - UNKNOWN_PENALTY
        # No path crosses from one word to the next if spaces stand only at the start of pieces.
        self.by_word = not any(SPACE in piece.lstrip(SPACE) for piece in pieces)
        self.known: dict[str, bytes] = {}

    def best_path(self, text: str) -> list[int]:
        """Token ids of the pieces with the highest total score; unknown characters as bytes."""
        scores, steps, done = [0.0], [(0, 0)], 0
        for end, (size, score, piece) in self.automaton.iter(text):
            while done <= end:
                scores.append(scores[done] + self.unknown)
                steps.append((1, -1))
                done += 1
            score += scores[done - size]
            if score > scores[done]:
                scores[done] = score
                steps[done] = (size, piece)
        ids, at = [self.byte_ids[b] for b in reversed(text[done:].encode())], done
        while at:
            size, piece = steps[at]
            ids += [piece] if piece >= 0 else [self.byte_ids[b] for b in reversed(text[at - 1].encode())]
            at -= size
        return ids[::-1]

    def encode(self, text: str) -> bytes:
        """Little-endian 32-bit token ids of a text, which is given a space in front.

        A character that stands for spaces in pieces is written as bytes, so that it isn't read back as a space.
        """
        if SPACE in text:
            mark = np.array([self.byte_ids[b] for b in SPACE.encode()], np.int32).tobytes()
            first, *rest = text.split(SPACE)
            return mark.join([self.encode(first), *map(self._words, rest)])
        return self._words(" " + text)

    def _words(self, text: str) -> bytes:
        ids = []
        for word in WORD.findall(text) if self.by_word else [text]:
            own = self.known.get(word)
            if own is None:
                own = np.array(self.best_path(word.replace(" ", SPACE)), np.int32).tobytes()
                if len(word) <= REMEMBERED_LENGTH:
                    self.known[word] = own
            ids.append(own)
        return b"".join(ids)

    def encode_all(self, texts: list[bytes]) -> list[bytes]:
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        return [self.encode(text.decode("utf-8", "replace")) for text in texts]

    def decode(self, ids: list[int]) -> bytes:
        """The text from which the ids were made, in UTF-8."""
        return b"".join([self.texts[i] for i in ids])[1:]


def encode_pieces(text: Column, vocabulary_dir: str | None = None) -> Column:
    """Token ids of each text as an array of integers; null texts count as empty and have one space."""
    model = read_vocabulary(vocabulary_dir, VOCABULARY)

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = PieceEncoder(model)
        for texts in batches:
            ids = list(chain.from_iterable(encoder.encode_all(block) for block in text_blocks(texts)))
            ends = np.cumsum([0, *map(len, ids)]) // 4
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), np.frombuffer(b"".join(ids), np.int32))

    return encode.asNondeterministic()(text)


def decode_pieces(ids: Column, vocabulary_dir: str | None = None) -> Column:
    """Texts from arrays of token ids; null stays null, and broken byte sequences become replacement marks."""
    model = read_vocabulary(vocabulary_dir, VOCABULARY)

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = PieceEncoder(model)
        for rows in batches:
            yield pa.array([None if own is None else encoder.decode(own).decode("utf-8", "replace")
                            for own in rows.to_pylist()], pa.string())

    return decode(ids)
