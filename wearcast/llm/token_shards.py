"""Training-order materialisation: token sequences in shuffled order, in shards of fixed size.

Texts become sequences of a fixed number of token ids.  A keyed Feistel permutation gives
each sequence its slot in the training order: no shuffled list is stored, and any slot can be
worked out from the key alone.  Each partition then holds one range of slots in order, so
sequence s lies at a known place of a known shard and reading can resume anywhere.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wearcast.llm.bpe import SPLIT_PATTERN, parse_ranks
from wearcast.llm.words import GOLDEN, mix
from wearcast.operators.common import join_dimension, rewritten

# Tokens of a sequence, and sequences of a shard (32 MB of two-byte ids).
SEQUENCE_TOKENS = 1024
SHARD_SEQUENCES = 16_384
ROUNDS = 4


def training_slots(index: np.ndarray, n: int, key: int) -> np.ndarray:
    """The slot of each index: a permutation of 0..n-1 chosen by ``key``.

    A Feistel network permutes the next power of four; a value that lands at n or above is
    permuted again until it falls below (cycle-walking), which keeps the map one to one.
    """
    half = np.uint64(max(1, ((n - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = mix(np.uint64(key % (1 << 64)) + np.arange(1, ROUNDS + 1, dtype=np.uint64) * GOLDEN)
    slots, out = index.astype(np.uint64), np.arange(len(index))
    while len(out):
        left, right = slots[out] >> half, slots[out] & mask
        for k in keys:
            left, right = right, left ^ (mix(right + k) & mask)
        slots[out] = left << half | right
        out = out[slots[out] >= n]
    return slots.astype(np.int64)


def token_sequences(docs: DataFrame, ranks_path: str, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """(doc_ids array<long>, n_tokens int, tokens binary): texts as sequences of ``length`` ids.

    The texts of a partition follow each other, each closed by the id after the last rank,
    and are cut every ``length`` ids; only a partition's last sequence is shorter, and
    filled up with that id.  Ids are unsigned little-endian numbers of two bytes, or of four
    for vocabularies beyond 65,535.  Null and empty texts add nothing.
    """
    with open(ranks_path, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ranks = parse_ranks(shared.value)
        encoding = tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        close = max(ranks.values(), default=-1) + 1
        kind = np.dtype("<u2" if close < 1 << 16 else "<u4")
        ids, owners = np.zeros(0, kind), np.zeros(0, np.int64)

        def rows(count: int) -> pd.DataFrame:
            pieces = [slice(i * length, (i + 1) * length) for i in range(count)]
            return pd.DataFrame({"doc_ids": [np.unique(owners[p]) for p in pieces],
                                 "n_tokens": [len(owners[p]) for p in pieces],
                                 "tokens": [np.pad(ids[p], (0, length - len(ids[p])), constant_values=close).tobytes()
                                            for p in pieces]})

        for frame in frames:
            texts = [(i, np.array([*encoding.encode_ordinary(t), close], kind))
                     for i, t in zip(frame["doc_id"], frame["text"], strict=True) if t]
            ids = np.concatenate([ids, *(t for _, t in texts)])
            owners = np.concatenate([owners, *(np.full(len(t), i) for i, t in texts)])
            if full := len(ids) // length:
                yield rows(full)
                ids, owners = ids[full * length:], owners[full * length:]
        if len(ids):
            yield rows(1)

    return docs.select("doc_id", "text").mapInPandas(cut, "doc_ids array<long>, n_tokens int, tokens binary")


def in_training_order(sequences: DataFrame, key: int, per_shard: int = SHARD_SEQUENCES) -> DataFrame:
    """``sequences`` with slot, shard and place (position within the shard), one partition per shard.

    The sequences are written once and numbered by file and row, which needs only a count
    per file; every slot from 0 to their number is taken once.  An empty table stays empty.
    """
    stored = rewritten(sequences, "sequences")
    columns = stored.columns
    numbered = stored.select("*", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    counts = numbered.groupBy("file").agg(F.count("*").alias("n"))
    starts = counts.select("file", (F.sum("n").over(Window.orderBy("file")) - F.col("n")).alias("start"))
    total = stored.count()

    @F.pandas_udf("long")
    def slot(index: pd.Series) -> pd.Series:
        return pd.Series(training_slots(index.to_numpy(), total, key))

    placed = (join_dimension(numbered, starts, "file").withColumn("slot", slot(F.col("start") + F.col("row")))
              .select("slot", F.floor(F.col("slot") / per_shard).cast("int").alias("shard"),
                      (F.col("slot") % per_shard).cast("int").alias("place"), *columns))
    shards = max(1, -(-total // per_shard))
    return placed.repartitionById(shards, F.col("shard")).sortWithinPartitions("slot")


def write_shards(ordered: DataFrame, folder: str) -> DataFrame:
    """Write each shard of ``in_training_order`` as one file of equal records; returns (shard, path, records, width).

    ``folder`` is a URI that all executors can write to (file, hdfs, s3, gs).  A file gets its
    name only when complete, so a task that is run again replaces it by the same bytes.
    width is the number of bytes of a record.
    """
    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = fs.FileSystem.from_uri(folder)
        out, shard, records = None, None, 0
        for frame in frames:
            for number, tokens in zip(frame["shard"], frame["tokens"], strict=True):
                if out is None:
                    shard, part = number, f"{root}/shard-{number:06d}.{os.getpid()}.part"
                    files.create_dir(root)
                    out = files.open_output_stream(part)
                out.write(tokens)
                records += 1
        if out is not None:
            out.close()
            files.move(part, path := f"{root}/shard-{shard:06d}.bin")
            yield pd.DataFrame({"shard": [shard], "path": [path], "records": [records], "width": [len(tokens)]})

    return ordered.select("shard", "tokens").mapInPandas(write, "shard int, path string, records long, width int")


def through_shards(ordered: DataFrame, folder: str) -> DataFrame:
    """Write the shards of ``in_training_order`` to ``folder`` at once; returns its rows with tokens read from there.

    The added column path names the file of each row's shard.
    """
    width = write_shards(ordered, folder).agg(F.max("width")).first()[0]

    @F.pandas_udf("binary")
    def record(shards: pd.Series, places: pd.Series) -> pd.Series:
        files, root = fs.FileSystem.from_uri(folder)
        out = pd.Series(index=shards.index, dtype=object)
        for shard, rows in places.groupby(shards):
            with files.open_input_file(f"{root}/shard-{shard:06d}.bin") as file:
                for i, place in rows.items():
                    file.seek(place * width)
                    out[i] = file.read(width)
        return out

    path = F.concat(F.lit(f"{folder}/shard-"), F.format_string("%06d", "shard"), F.lit(".bin"))
    return ordered.drop("tokens").withColumns({"tokens": record("shard", "place"), "path": path})


def read_from(folder: str, slot: int, width: int, per_shard: int = SHARD_SEQUENCES) -> Iterator[bytes]:
    """Records of ``width`` bytes from a slot on, in training order, across shards."""
    files, root = fs.FileSystem.from_uri(folder)
    shard, place = divmod(slot, per_shard)
    while files.get_file_info(path := f"{root}/shard-{shard:06d}.bin").is_file:
        with files.open_input_file(path) as file:
            file.seek(place * width)
            while record := file.read(width):
                yield record
        shard, place = shard + 1, 0
