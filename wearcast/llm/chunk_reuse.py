"""Byte-level BPE that encodes passages shared by documents once.

A rolling hash over the last bytes cuts texts where their content says so, so equal passages
give equal chunks wherever they stand.  Each worker encodes a chunk when it first meets it and
remembers the ids.  Ids near the border of two chunks depend on both sides.  They are repaired:
the text around a border is encoded again as one piece, from the last word start before it to
the first one after it, over as many chunks as it takes.  No token reaches across a word start,
so from there on both encodings agree exactly.
"""

from __future__ import annotations

import json
import re
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearcast.llm.arrow_text import blocks
from wearcast.llm.bpe import SPLIT_PATTERN
from wearcast.llm.words import GOLDEN

# Vocabulary file in the tokenizer folder.
DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# A chunk border depends on this many bytes before it (a power of two) and comes once in 2**BORDER_BITS bytes.
WINDOW = 16
BORDER_BITS = 8
# Longer chunks are encoded but not remembered; the table is emptied at TABLE_BYTES of remembered text.
LONGEST_KEPT = 4096
TABLE_BYTES = 16_000_000

_FIRST_WORD_START = re.compile(r"(?<=\S)[ \n]")
_LAST_WORD_START = re.compile(r".*\S(?=[ \n])", re.DOTALL)
_NONE = np.zeros(0, np.int32)


def chunk_borders(data: np.ndarray) -> np.ndarray:
    """Positions at which UTF-8 bytes are cut, by a hash of the WINDOW bytes before each.

    Of neighbouring positions only the first counts, so repetitive bytes don't fall to pieces,
    and no character is cut.
    """
    hashes, power, width = data.astype(np.uint64) + np.uint64(1), int(GOLDEN), 1
    while width < WINDOW:
        longer = hashes.copy()
        longer[width:] += hashes[:-width] * np.uint64(power)
        hashes, power, width = longer, power * power % 2**64, 2 * width
    chosen = (hashes * GOLDEN) >> np.uint64(64 - BORDER_BITS) == 0
    first = chosen[:-1] & ~np.append(False, chosen[:-2])
    positions = np.flatnonzero(first & ((data[1:] & 0xC0) != 0x80)) + 1
    return positions[positions >= WINDOW]


def _byte_characters() -> dict[str, int]:
    """How vocabulary files spell bytes: printable characters as themselves, the others from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(others)}


class Vocabulary:
    """Tokens of a vocabulary file whose ids follow the order of its merges, and its special tokens."""

    def __init__(self, content: bytes):
        model = json.loads(content)
        spelled = _byte_characters()
        ranks = {bytes(map(spelled.__getitem__, token)): i for token, i in model["model"]["vocab"].items()
                 if all(c in spelled for c in token)}
        added = model.get("added_tokens") or []
        self.special = {token["content"]: token["id"] for token in added}
        for token in self.special:
            ranks.pop(token.encode(), None)
        merged = [ranks.get(bytes(map(spelled.__getitem__, "".join(pair if isinstance(pair, list) else pair.split(" ")))))
                  for pair in model["model"]["merges"]]
        if None in merged or merged != sorted(merged):
            raise ValueError("the ids of the vocabulary must follow the order of its merges")
        if any(token[flag] for token in added for flag in ("single_word", "lstrip", "rstrip")):
            raise ValueError("special tokens that take in neighbouring text are not supported")
        self.tokens = {i: token for token, i in ranks.items()} | {i: token.encode() for token, i in self.special.items()}
        self.encoding = tiktoken.Encoding("vocabulary", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.special_pattern = re.compile("|".join(re.escape(t) for t in sorted(self.special, key=len, reverse=True))
                                          or r"(?!)")


class Encoder:
    """Encodes texts chunk by chunk, with a bounded table of the chunks and borders met so far."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.chunks: dict[bytes, tuple[str, np.ndarray | None, str]] = {}
        self.seams: dict[str, np.ndarray] = {}
        self.kept = self.encoded = 0

    def _ids(self, text: str) -> np.ndarray:
        self.encoded += len(text)
        return self.vocabulary.encoding.encode_to_numpy(text, disallowed_special=()).astype(np.int32) if text else _NONE

    def _keep(self, size: int) -> bool:
        if size > LONGEST_KEPT:
            return False
        if self.kept > TABLE_BYTES:
            self.chunks.clear()
            self.seams.clear()
            self.kept = 0
        self.kept += size
        return True

    def _chunk(self, chunk: bytes) -> tuple[str, np.ndarray | None, str]:
        """(text up to the first word start, ids from there to the last one, text after it).

        Without a word start the ids are None, and the first text is all of the chunk.
        """
        known = self.chunks.get(chunk)
        if known is None:
            text = chunk.decode("utf-8", "replace")
            start = _FIRST_WORD_START.search(text)
            if start is None:
                known = text, None, ""
            else:
                first, last = start.start(), _LAST_WORD_START.match(text).end()
                known = text[:first], self._ids(text[first:last]), text[last:]
            if self._keep(len(chunk)):
                self.chunks[chunk] = known
        return known

    def _seam(self, text: str) -> np.ndarray:
        ids = self.seams.get(text)
        if ids is None:
            ids = self._ids(text)
            if self._keep(len(text)):
                self.seams[text] = ids
        return ids

    def _section(self, data: bytes, borders: list[int]) -> list[np.ndarray]:
        """Ids of a text without special tokens, cut at ``borders``."""
        parts, pending, start = [], [], 0
        for end in (*borders, len(data)):
            head, ids, tail = self._chunk(data[start:end])
            start = end
            pending.append(head)
            if ids is not None:
                parts += self._seam("".join(pending)), ids
                pending = [tail]
        parts.append(self._seam("".join(pending)))
        return parts

    def encode(self, data: bytes, borders: list[int]) -> np.ndarray:
        """Ids of a UTF-8 text; the spelling of a special token gives its id."""
        parts, start = [], 0
        if self.vocabulary.special:
            text = data.decode("utf-8", "replace") if any(t.encode() in data for t in self.vocabulary.special) else ""
            for found in self.vocabulary.special_pattern.finditer(text):
                section = text[start:found.start()].encode()
                parts += self._section(section, chunk_borders(np.frombuffer(section, np.uint8)).tolist())
                parts.append(np.array([self.vocabulary.special[found[0]]], np.int32))
                start = found.end()
            if start:
                data = text[start:].encode()
                borders = chunk_borders(np.frombuffer(data, np.uint8)).tolist()
        parts += self._section(data, borders)
        return np.concatenate(parts)


@cache
def _vocabulary(content: bytes) -> Vocabulary:
    return Vocabulary(content)


@cache
def _encoder(content: bytes) -> Encoder:
    return Encoder(_vocabulary(content))


def shared_vocabulary(df: DataFrame, path: str) -> Broadcast:
    """The vocabulary file's bytes as a broadcast variable: a few MB for 50,000 tokens."""
    with open(path, "rb") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


def encode(text: Column, vocabulary: Broadcast) -> Column:
    """Ids (array<int>) of each whole text; null and empty texts give []."""
    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        encoder, found = _encoder(vocabulary.value), [_NONE]
        for _, data, offsets in blocks(texts):
            borders, content = chunk_borders(data) if len(data) > WINDOW else _NONE, data.tobytes()
            for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
                # A border near the start of a text would depend on the text before it.
                low, high = np.searchsorted(borders, (start + WINDOW, end))
                found.append(encoder.encode(content[start:end], (borders[low:high] - start).tolist()))
        ends = np.cumsum([len(ids) for ids in found], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found)))

    return ids(text)


def decode(ids: Column, vocabulary: Broadcast) -> Column:
    """Text of each array of ids, special tokens included; null gives ''.

    Bytes that are not valid UTF-8 come out as U+FFFD; an id that the vocabulary lacks is an error.
    """
    @F.arrow_udf("string")
    def text(rows: pa.Array) -> pa.Array:
        token = _vocabulary(vocabulary.value).tokens.__getitem__
        return pa.array([b"".join(map(token, row.values.to_numpy() if row.is_valid else ())).decode("utf-8", "replace")
                         for row in rows], pa.string())

    return text(ids)
