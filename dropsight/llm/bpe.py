"""Byte-pair encoding by backtracking, and decoding by an offset table.

An encoder normally replays merges in order of rank.  The same result comes
from walking the word once: take the longest vocabulary entry that starts
here (found with an Aho-Corasick automaton), accept it if no merge would have
crossed the border to the token before it, else try the next shorter entry,
else step back.  Words repeat, so each worker remembers the ones it has seen.
"""

from __future__ import annotations

import json
import re
import struct
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

REMEMBERED_WORDS = 800_000
END = "</w>"
# The usual split into words.  Latin texts need only lower case before it, and
# a plainer pattern does the same for them.
_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_PLAIN = re.compile("[!-~À-ÖØ-öø-ÿ]*")
_PLAIN_WORDS = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ]+")
# Bytes that are no visible letter in Latin-1 have letters from 256 on.
_HIDDEN = [*range(33), *range(127, 161), 173]
_BYTE_LETTERS = {byte: 256 + n for n, byte in enumerate(_HIDDEN)}


class WordEncoder:
    """Exact merges of a vocabulary whose ids follow the order of its merges."""

    def __init__(self, vocab: dict[str, int], merges: list[list[str]]) -> None:
        # The closing letter of a word is another symbol than the same letter
        # inside it; it is moved to a range of its own, so a word is a string.
        self.ids = {self._symbols(token): i for token, i in vocab.items()}
        size = max(vocab.values()) + 1
        self._left, self._right = list(range(size)), list(range(size))
        self._merged: dict[tuple[int, int], int] = {}
        for left, right in merges:
            whole, a, b = vocab[left + right], vocab[left], vocab[right]
            self._left[whole], self._right[whole] = a, b
            self._merged[a, b] = whole
        self._length = [0] * size
        self._automaton = ahocorasick.Automaton()
        for token, i in self.ids.items():
            self._length[i] = len(token)
            self._automaton.add_word(token, i)
        self._automaton.make_automaton()
        self._shorter = [-1] * size
        for token, i in self.ids.items():
            self._shorter[i] = next((self.ids[token[:n]] for n in range(len(token) - 1, 0, -1)
                                     if token[:n] in self.ids), -1)
        self._compatible: dict[tuple[int, int], bool] = {}

    @staticmethod
    def _symbols(token: str) -> str:
        if token.endswith(END) and len(token) > len(END):
            body = token[:-len(END)]
            return body[:-1] + chr(ord(body[-1]) + 0x1000)
        return token

    def _fits(self, left: int, right: int) -> bool:
        """Whether no merge earlier than those inside both tokens crosses their border.

        Undo the latest merge on either side step by step; a pair at the
        border that would have merged before that step rules the border out.
        """
        known = self._compatible.get((left, right))
        if known is not None:
            return known
        a, b, before = left, right, len(self._left)
        fits = True
        while True:
            crossing = self._merged.get((a, b))
            if crossing is not None and crossing < before:
                fits = False
                break
            inner_a, inner_b = self._right[a], self._left[b]
            if inner_a == a and inner_b == b:
                break
            if inner_b == b or (inner_a != a and a > b):
                before, a = a, inner_a
            else:
                before, b = b + 1, inner_b
        if len(self._compatible) > 2_000_000:
            self._compatible.clear()
        self._compatible[left, right] = fits
        return fits

    def encode(self, word: str) -> list[int]:
        """Ids of one word given in byte letters."""
        text = word[:-1] + chr(ord(word[-1]) + 0x1000)
        whole = self.ids.get(text)
        if whole is not None and self._replays(whole):
            return [whole]
        # Matches come by rising end, so the longest at each start is kept.
        longest = {}
        length = self._length
        for end, token in self._automaton.iter(text):
            longest[end + 1 - length[token]] = token
        size, at, last = len(text), 0, -1
        out: list[int] = []
        closed = set()
        token = longest[0]
        while True:
            end = at + length[token]
            if end not in closed and (last < 0 or self._fits(last, token)):
                out.append(token)
                if end == size:
                    return out
                last, at, token = token, end, longest[end]
                continue
            token = self._shorter[token]
            while token < 0:
                closed.add(at)
                token = out.pop()
                at -= length[token]
                last = out[-1] if out else -1
                token = self._shorter[token]

    def _replays(self, token: int) -> bool:
        """Whether the merges that build ``token`` would happen in that order."""
        left, right = self._left[token], self._right[token]
        if left == token:
            return True
        known = self._compatible.get((token, -1))
        if known is None:
            known = self._builds(left, right, token)
            self._compatible[token, -1] = known
        return known

    def _builds(self, left: int, right: int, whole: int) -> bool:
        saved = self._merged.pop((left, right))
        self._compatible.pop((left, right), None)
        fits = self._fits(left, right)
        self._compatible.pop((left, right), None)
        self._merged[left, right] = saved
        return fits and self._replays(left) and self._replays(right)


def _joined(parts: pa.Array, borders: np.ndarray) -> pa.Array:
    """Parts between two borders joined to one binary value."""
    _, offsets, data = parts.buffers()
    ends = np.frombuffer(offsets, np.int64)[parts.offset + borders]
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(borders) - 1,
                                            [None, pa.py_buffer(ends), data])


class WordBpe:
    """A lower-casing word vocabulary file: text to ids and ids to text."""

    def __init__(self, definition: str) -> None:
        spec = json.loads(definition)
        model = spec["model"]
        self._encoder = WordEncoder(model["vocab"], model["merges"])
        self._special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        names = "|".join(re.escape(s) for s in sorted(self._special, key=len, reverse=True))
        self._special_pattern = re.compile(f"({names})") if names else None
        self._usual = json.dumps(_WORDS) in json.dumps(spec["pre_tokenizer"])
        rules = Tokenizer.from_str(definition)
        self._normalize = rules.normalizer.normalize_str
        self._split = rules.pre_tokenizer.pre_tokenize_str
        self._seen: dict[str, bytes] = {}
        tokens = {i: t for t, i in model["vocab"].items()} | {i: t for t, i in self._special.items()}
        self._entries = pa.array([(tokens.get(i, "") + " ").encode() for i in range(max(tokens) + 1)],
                                 pa.large_binary())

    def _encode_part(self, part: str) -> list[int]:
        """Ids of any text without spaces, by the rules of the vocabulary file."""
        ids: list[int] = []
        pieces = self._special_pattern.split(part) if self._special_pattern else [part]
        for piece in pieces:
            if piece in self._special:
                ids.append(self._special[piece])
                continue
            for word, _ in self._split(self._normalize(piece)):
                ids += self._encoder.encode(word)
        return ids

    def _encode_word(self, part: str) -> bytes:
        """Ids of a text without spaces and line breaks.

        Most of those that are new differ from known ones in capitals and marks
        only, so words are remembered without these.
        """
        known = self._seen.get(part)
        if known is not None:
            return known
        if self._usual and _PLAIN.fullmatch(part) \
                and not (self._special_pattern and self._special_pattern.search(part)):
            words = _PLAIN_WORDS.findall(part.lower())
            if words != [part]:
                return b"".join([self._seen.get(word) or self._encode_word(word) for word in words])
            ids = self._encoder.encode(part if part.isascii()
                                       else part.encode().decode("latin-1").translate(_BYTE_LETTERS))
        else:
            ids = self._encode_part(part)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(part) <= 64:
            if len(self._seen) >= REMEMBERED_WORDS:
                self._seen.clear()
            self._seen[part] = packed
        return packed

    def encode_column(self, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Ids of each text as little-endian unsigned 32-bit integers, and their decoded text.

        Each different word of the column is looked up once.  Results of words
        that follow each other also do so in memory, so those of a text are
        one stretch of bytes and need no joining.
        """
        words = pc.split_pattern(pc.replace_substring(texts.cast(pa.large_string()), "\n", " "), " ")
        different = words.flatten().dictionary_encode()
        known = self._seen.get
        found = pa.array([known(word) or self._encode_word(word) for word in different.dictionary.to_pylist()],
                         pa.large_binary())
        ids = _joined(found.take(different.indices), words.offsets.to_numpy() - words.offsets[0].as_py())
        _, offsets, data = ids.buffers()
        borders = np.frombuffer(offsets, np.int64) // 4
        tokens = np.frombuffer(data or b"", "<u4")[:borders[-1]]
        decoded = _joined(self._entries.take(pa.array(tokens)), borders)
        # Entries are separated by spaces, so the last one's goes.
        return ids.cast(pa.binary()), pc.binary_slice(decoded, 0, -1).cast(pa.string())


_LOADED: dict[int, WordBpe] = {}


def encode_texts(docs: DataFrame, vocabulary: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Encode whole texts and decode them again.

    ``vocabulary`` is the path of a lower-casing word-level BPE file as the
    driver sees it; its content is sent to the tasks once.  Returns one row per input
    row: the id, ``ids`` (binary, little-endian unsigned 32-bit) and
    ``decoded`` (string, entries separated by spaces).  Null texts count as
    empty and give no ids; white space gives no ids; repeated rows and null
    ids come back as they are; other columns are ignored.
    """
    with open(vocabulary, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(definition.value)
        if key not in _LOADED:
            _LOADED.clear()
            _LOADED[key] = WordBpe(definition.value)
        bpe = _LOADED[key]
        for rows in batches:
            for at in range(0, len(rows), 500):
                part = rows.slice(at, 500)
                yield pa.RecordBatch.from_arrays([part.column("id"), *bpe.encode_column(part.column("text"))],
                                                 names=[id_col, "ids", "decoded"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return rows.mapInArrow(encode, f"`{id_col}` long, ids binary, decoded string")
