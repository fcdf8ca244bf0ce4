"""Token ids of many texts, by encoding each distinct piece of text once.

Tokenizers spend their time on words. Texts are cut before spaces and line
breaks, where no token of the supported vocabularies can begin earlier, so
the pieces' ids joined are the text's ids. A worker looks pieces up by hash in
arrays and gives the tokenizer only those it has not met yet, many at a time.
"""

from __future__ import annotations

import os
import re

import numpy as np

from shelfspark.llm.key_numbers import KeyNumbers
from shelfspark.llm.words import span_hashes

#: Pieces whose ids a worker remembers: the first so many that it meets, as common words come early.
REMEMBERED = 1 << 21
#: Pieces that are given to the tokenizer as one string.
JOINED = 2000

_SPACE = np.zeros(256, bool)
_SPACE[[*b"\t\n\x0b\x0c\r "]] = True
_CUT = np.zeros(256, bool)
_CUT[[*b" \n"]] = True
#: Last two bytes, in UTF-8, of the white space characters beyond ASCII.
_WIDE_SPACE = np.zeros(1 << 16, bool)
_WIDE_SPACE[[int.from_bytes(chr(c).encode()[-2:], "big") for c in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]] = True


def _after_space(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether the character before each place may be white space (some other characters count as it, which only costs time)."""
    last = data[at - 1]
    return _SPACE[last] | ((last >= 128) & _WIDE_SPACE[(data[np.maximum(at - 2, 0)].astype(np.int64) << 8) | last])


def gathered(begins: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The places begins[i], begins[i] + 1, ... of ``counts[i]`` entries for each i, one after the other."""
    ends = np.cumsum(counts)
    return np.repeat(begins - (ends - counts), counts) + np.arange(ends[-1] if len(ends) else 0)


class TextPieces:
    """A block of texts, cut before each space or line break that follows no white space."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        inside = np.flatnonzero(_CUT[data])
        inside = inside[inside > 0]
        inside = inside[~_after_space(data, inside)]
        begins = bounds[:-1][bounds[1:] > bounds[:-1]]
        self.data = data
        self.starts = np.union1d(inside, begins).astype(np.int64)
        self.ends = np.append(self.starts[1:], len(data)).astype(np.int64)[: len(self.starts)]
        self.first = np.searchsorted(self.starts, bounds)
        self.hashes = span_hashes(data, self.starts, self.ends)


class PieceEncoder:
    """Encodes blocks of texts; subclasses hand strings to their tokenizer."""

    def __init__(self, token_bytes: list[bytes], remembered: int = REMEMBERED):
        self.token_sizes = np.array([len(b) for b in token_bytes], np.int64)
        self._known = KeyNumbers(remembered)
        self.kind = np.uint16 if len(token_bytes) <= 1 << 16 else np.uint32
        self._ids = np.zeros(1 << 16, self.kind)
        self._ends = np.zeros(1 << 16, np.int64)  # of each known piece's ids; entry 0 is for "before the first"

    def encode_joined(self, text: str) -> np.ndarray:
        raise NotImplementedError

    def encode_each(self, texts: list[str]) -> list[np.ndarray]:
        raise NotImplementedError

    def ids(self, pieces: TextPieces) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts of a block, and where each text's begin."""
        numbers = self._known.find(pieces.hashes).astype(np.int64)
        new = np.flatnonzero(numbers < 0)
        size = self._known.size
        if len(new):
            keys, at, back = np.unique(pieces.hashes[new], return_index=True, return_inverse=True)
            at = new[at]
            self._append(size, *self._encode(pieces.data, pieces.starts[at], pieces.ends[at]))
            numbers[new] = size + back
            if size + len(keys) <= self._known.capacity:
                self._known.add(keys)  # else their ids are written over by the next block's
        begins = self._ends[numbers]
        counts = self._ends[numbers + 1] - begins
        ends = np.concatenate([[0], np.cumsum(counts)])
        return self._ids[gathered(begins, counts)], ends[pieces.first]

    def _append(self, size: int, ids: np.ndarray, counts: np.ndarray) -> None:
        begin = self._ends[size]
        self._ids = _grown(self._ids, begin + len(ids))
        self._ends = _grown(self._ends, size + len(counts) + 1)
        self._ids[begin : begin + len(ids)] = ids
        self._ends[size + 1 : size + len(counts) + 1] = begin + np.cumsum(counts)

    def _encode(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of distinct pieces. Those that begin with a cut and end in no white space can stand side by side in one string."""
        safe = _CUT[data[starts]] & ~_after_space(data, ends)
        found: list = [None] * len(starts)
        joined = np.flatnonzero(safe)
        for i in range(0, len(joined), JOINED):
            part = joined[i : i + JOINED]
            sizes = ends[part] - starts[part]
            ids = self.encode_joined(data[gathered(starts[part], sizes)].tobytes().decode())
            reached = np.concatenate([[0], np.cumsum(self.token_sizes[ids])])
            cuts = np.concatenate([[0], np.cumsum(sizes)])
            at = np.minimum(np.searchsorted(reached, cuts), len(reached) - 1)
            if reached[-1] == cuts[-1] and (reached[at] == cuts).all():
                for k, a, b in zip(part.tolist(), at[:-1].tolist(), at[1:].tolist()):
                    found[k] = ids[a:b]
        single = [k for k, ids in enumerate(found) if ids is None]
        for i in range(0, len(single), JOINED):
            part = single[i : i + JOINED]
            texts = [data[a:b].tobytes().decode() for a, b in zip(starts[part].tolist(), ends[part].tolist())]
            for k, ids in zip(part, self.encode_each(texts), strict=True):
                found[k] = ids
        return np.concatenate(found).astype(self.kind), np.array([len(ids) for ids in found])


def _grown(array: np.ndarray, size: int) -> np.ndarray:
    if size <= len(array):
        return array
    out = np.zeros(max(size, len(array) * 3 // 2), array.dtype)
    out[: len(array)] = array
    return out


class BytePairEncoder(PieceEncoder):
    """Byte-level vocabularies of the ``tokenizers`` library, whose splitting rule keeps white space with the word behind it."""

    def __init__(self, definition: str, plain_specials: bool = False):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a worker for each core
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = plain_specials
        super().__init__(byte_level_tokens(self.tokenizer))

    def encode_joined(self, text: str) -> np.ndarray:
        return self.encode_each([text])[0]

    def encode_each(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.int64) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def byte_level_tokens(tokenizer) -> list[bytes]:
    """The bytes of each token of a byte-level vocabulary, by id; empty for unused ids.

    Such vocabularies write a byte that is a visible Latin-1 character as that
    character, and the others, in order, as the characters from U+0100 on.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_of = {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(b for b in range(256) if b not in visible)}
    vocabulary = tokenizer.get_vocab(with_added_tokens=True)
    added = {t.content for t in tokenizer.get_added_tokens_decoder().values()}
    tokens = [b""] * (max(vocabulary.values(), default=-1) + 1)
    for text, number in vocabulary.items():
        tokens[number] = text.encode() if text in added else bytes(byte_of[c] for c in text)
    return tokens


class SentencePieceEncoder(PieceEncoder):
    """SentencePiece vocabularies with byte fallback that put a space before each text.

    Takes texts that begin with that space. Pieces that the model would
    change, so that its tokens do not spell them, get no ids.
    """

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_proto=model)
        self.tokens = sentence_piece_tokens(self.model)
        if any(re.search(b"[^ ] |.\n", t, re.DOTALL) for t in self.tokens):
            raise ValueError("this vocabulary has tokens that reach over the beginning of a word")
        super().__init__(self.tokens)

    def _behind(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of texts behind a first letter, which takes the space that the model adds; without that letter's."""
        lead = len(self.model.encode("x"))
        return [np.array(ids[lead:], np.int64) for ids in self.model.encode(["x" + t for t in texts], num_threads=1)]

    def encode_joined(self, text: str) -> np.ndarray:
        return self._behind([text])[0]

    def encode_each(self, texts: list[str]) -> list[np.ndarray]:
        spelled = lambda ids: b"".join(map(self.tokens.__getitem__, ids.tolist()))
        return [ids if spelled(ids) == t.encode() else ids[:0] for t, ids in zip(texts, self._behind(texts), strict=True)]


def sentence_piece_tokens(model) -> list[bytes]:
    """The bytes of each token of a SentencePiece vocabulary, by id; empty for control tokens."""
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    return [bytes([int(p[3:5], 16)]) if model.is_byte(i) else b"" if model.is_control(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
