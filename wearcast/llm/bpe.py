"""Byte-level BPE: encoding with a lazily built transducer, and streaming decoding.

The merge table is turned into a finite-state transducer that reads bytes and writes token
ids.  It rests on one property of BPE: a token sequence is the encoding of its text exactly
if each pair of neighbours is the encoding of the pair's own bytes.  Each prefix of a word
therefore has one last token, and a state only has to hold the positions from which a token
may still be running, with the tokens that lead to each.  Tokens that all of these share are
written at once, so the lookahead is bounded by the longest token.  States are made when a
text first needs them and kept in a table (lazy determinisation).
"""

from __future__ import annotations

import base64
import codecs
import hashlib
import re
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import chain, islice

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rank file of the default vocabulary, in the tokenizer folder.
DEFAULT_RANKS = "byte_bpe_50k.tiktoken"
# Splits a text into the pieces that are encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Tables of states and encoded pieces are emptied at this many entries, which bounds memory.
TABLE_LIMIT = 300_000


def parse_ranks(data: bytes) -> dict[bytes, int]:
    """Token bytes and rank, from lines of one base64 token and its rank each."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines())}


class _State(dict):
    """Byte -> (next state, ids written); a missing byte is worked out on first use.

    Each branch is (bytes of the token running from some position, the token that ends
    there, ids from the last written one to there).  The last branch has no running bytes:
    it is how the text would be encoded if it ended here.
    """

    __slots__ = ("branches", "transducer")

    def __init__(self, transducer: Transducer, branches: tuple):
        self.transducer, self.branches = transducer, branches

    def __missing__(self, byte: int) -> tuple[_State, tuple[int, ...]]:
        self[byte] = step = self.transducer.step(self.branches, byte)
        return step


class Transducer:
    """Encodes pieces of text byte by byte, by the merges that ``ranks`` implies."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {i: token for token, i in ranks.items()}
        self.running = {token[:n] for token in ranks for n in range(1, len(token))}
        self.edges: dict[tuple[int, bool], list[tuple[bytes, int]]] = {}
        self.reset()

    def reset(self) -> None:
        self.follows: dict[tuple[int, int], bool] = {}
        self.states: dict[tuple, _State] = {}
        self.start = self._state(((b"", -1, ()),))

    def _state(self, branches: tuple) -> _State:
        state = self.states.get(branches)
        if state is None:
            state = self.states[branches] = _State(self, branches)
        return state

    def _halves(self, token: bytes) -> tuple[bytes, bytes] | None:
        """The two tokens whose merge makes ``token``; None for a single byte."""
        parts = [token[i:i + 1] for i in range(len(token))]
        while len(parts) > 2:
            ranks = [self.ranks.get(a + b, len(self.ranks)) for a, b in zip(parts, parts[1:], strict=False)]
            at = ranks.index(min(ranks))
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return tuple(parts) if len(parts) == 2 else None

    def _edge(self, token: int, right: bool) -> list[tuple[bytes, int]]:
        """What stands at one end of a token while it is being merged, and the rank that ends each stage."""
        key = (token, right)
        if key not in self.edges:
            halves = self._halves(self.tokens[token])
            below = [] if halves is None else self._edge(self.ranks[halves[right]], right)
            stages = [(part, min(rank, token)) for part, rank in below]
            self.edges[key] = [*stages, (self.tokens[token], len(self.ranks))]
        return self.edges[key]

    def _may_follow(self, left: int, right: int) -> bool:
        """Whether no merge joins bytes across the border of two neighbouring tokens.

        Merges happen in the order of their ranks, the leftmost first among equals, so it
        is enough to replay what stands on each side of the border.
        """
        if left < 0:
            return True
        pair = (left, right)
        known = self.follows.get(pair)
        if known is None:
            before, after = self._edge(left, True), self._edge(right, False)
            i = j = 0
            known = True
            while True:
                across = self.ranks.get(before[i][0] + after[j][0], len(self.ranks))
                if across < before[i][1] and across <= after[j][1] and across < len(self.ranks):
                    known = False
                    break
                if before[i][1] == after[j][1] == len(self.ranks):
                    break
                if before[i][1] <= after[j][1]:
                    i += 1
                else:
                    j += 1
            self.follows[pair] = known
        return known

    def step(self, branches: tuple, byte: int) -> tuple[_State, tuple[int, ...]]:
        end, live, ended = bytes((byte,)), [], None
        for run, last, ids in branches:
            run += end
            if ended is None:
                token = self.ranks.get(run)
                if token is not None and self._may_follow(last, token):
                    ended = (b"", token, (*ids, token))
            if run in self.running:
                live.append((run, last, ids))
        live.append(ended)
        shared = 0
        for token in live[0][2]:
            if any(ids[shared:shared + 1] != (token,) for _, _, ids in live):
                break
            shared += 1
        if not shared:
            return self._state(tuple(live)), ()
        written = ended[2][:shared]
        return self._state(tuple((run, last, ids[shared:]) for run, last, ids in live)), written

    def encode(self, data: bytes) -> tuple[int, ...]:
        if data in self.ranks:
            return (self.ranks[data],)
        if len(self.states) > TABLE_LIMIT or len(self.follows) > TABLE_LIMIT:
            self.reset()
        state, ids = self.start, []
        for byte in data:
            state, written = state[byte]
            if written:
                ids += written
        return (*ids, *state.branches[-1][2])


class _Pieces(dict):
    """Ids of the pieces that follow a fixed prefix, worked out on first use."""

    def __init__(self, tokenizer: Tokenizer, prefix: str):
        self.tokenizer, self.prefix = tokenizer, prefix

    def __missing__(self, piece: str) -> tuple[int, ...]:
        if len(self) > TABLE_LIMIT:
            self.clear()
        encode = self.tokenizer.transducer.encode
        self[piece] = ids = tuple(chain.from_iterable(
            encode(part.encode()) for part in _SPLIT.findall(self.prefix + piece)))
        return ids


_SPLIT = regex.compile(SPLIT_PATTERN)
_TWO_SPACES = re.compile(r"\s\s")


class Tokenizer:
    def __init__(self, ranks: dict[bytes, int]):
        self.transducer = Transducer(ranks)
        self.tokens = self.transducer.tokens
        self.first, self.later = _Pieces(self, ""), _Pieces(self, " ")

    def encode(self, text: str) -> list[int]:
        """Token ids of a text, without special tokens."""
        if _TWO_SPACES.search(text):
            return list(chain.from_iterable(map(self.first.__getitem__, _SPLIT.findall(text))))
        # Without runs of white space no piece reaches across a space, so words can be looked up whole.
        head, *rest = text.split(" ")
        return [*self.first[head], *chain.from_iterable(map(self.later.__getitem__, rest))]

    def decode_stream(self, ids: Iterable[int], step: int = 4096) -> Iterator[str]:
        """Text of a stream of ids, piece by piece.

        A character whose bytes are spread over several tokens comes out once it is
        complete; bytes that are not valid UTF-8 come out as U+FFFD.
        """
        decoder = codecs.getincrementaldecoder("utf-8")("replace")
        ids = iter(ids)
        while block := b"".join(map(self.tokens.__getitem__, islice(ids, step))):
            yield decoder.decode(block)
        yield decoder.decode(b"", final=True)


@cache
def _tokenizer(ranks: bytes) -> Tokenizer:
    return Tokenizer(parse_ranks(ranks))


def _shared_ranks(df: DataFrame, path: str):
    """The rank file's bytes as a broadcast variable: about 1 MB for 50,000 tokens."""
    with open(path, "rb") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


def encode(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``docs`` with token_ids array<int>: the ids of each whole text; null and empty texts give []."""
    ranks = _shared_ranks(docs, ranks_path)

    @F.pandas_udf("array<int>")
    def ids(texts: pd.Series) -> pd.Series:
        tokenizer = _tokenizer(ranks.value)
        return pd.Series([np.array(tokenizer.encode(t or ""), np.int32) for t in texts], dtype=object)

    return docs.withColumn("token_ids", ids("text"))


def decode(rows: DataFrame, ranks_path: str) -> DataFrame:
    """``rows`` with decoded string: the text of token_ids; null gives ''."""
    ranks = _shared_ranks(rows, ranks_path)

    @F.pandas_udf("string")
    def text(ids: pd.Series) -> pd.Series:
        tokenizer = _tokenizer(ranks.value)
        return pd.Series(["".join(tokenizer.decode_stream(() if i is None else i)) for i in ids], dtype=object)

    return rows.withColumn("decoded", text("token_ids"))


def round_trip_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256): each whole text encoded and decoded again.

    The digests are of the decimal ids joined by one space, and of the decoded text's UTF-8
    bytes.  Null and empty texts have no tokens.  Only digests leave the tasks.
    """
    ranks = _shared_ranks(docs, ranks_path)

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(texts: pd.Series) -> pd.DataFrame:
        tokenizer, rows = _tokenizer(ranks.value), []
        for text in texts:
            ids = tokenizer.encode(text or "")
            decoded = hashlib.sha256()
            for part in tokenizer.decode_stream(ids):
                decoded.update(part.encode())
            rows.append((len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(), decoded.hexdigest()))
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", digests("text").alias("d")).select("doc_id", "d.*")
