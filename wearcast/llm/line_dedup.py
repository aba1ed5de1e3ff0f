"""Fuzzy line deduplication: of each group of alike lines in a corpus, one line stays.

Everything runs as DataFrame expressions.  A line's MinHash signature takes one hash per
character shingle; each signature value is the smallest hash after flipping a fixed set of
bits, which orders the shingles anew.  The signature is cut into bands; lines that agree in
a band are candidates, and the exact Jaccard similarity of their shingle sets decides.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearcast.llm.linking import link_marked_rows
from wearcast.operators.common import join_dimension, stable_store

# Characters of a shingle.  One changed character spoils this many shingles, so with longer ones a short
# line would not be alike to itself with one edit: with 5, lines from 49 characters on are.
SHINGLE = 5
SIMILARITY = 0.8
# Bands x rows of the signature: a pair at exactly SIMILARITY is found with probability
# 1 - (1 - 0.8^4)^12 = 0.998, a pair at 0.2 with probability 0.02.
BANDS, ROWS = 12, 4
# Shingles hashed in one row while signatures are computed.
STRIDE = 8
# 64-bit words of the bitmap that rules out most false candidates before their texts are fetched.
BITMAP_WORDS = 16
# A mark has one bit of each signature value.  Alike lines differ in a tenth of them on average, unrelated ones
# in half; more than this many differ in fewer than one in a thousand pairs at exactly SIMILARITY.
MARK_BITS = 15


def _mask(i: int) -> int:
    """Bits to flip for the i-th order, as a signed 32-bit number: the leading ones differ, the others are spread."""
    value = (i * (1 << 32) // (BANDS * ROWS)) ^ (i * 0x9E3779B9 % (1 << 26))
    return value - (1 << 32) if value >= 1 << 31 else value


def _normal(line: Column) -> Column:
    """The line as it is compared: without case and outer blanks, filled up to one shingle."""
    text = F.lower(F.trim(line))
    return F.when(F.length(text) < SHINGLE, F.rpad(text, SHINGLE, "\\0")).otherwise(text)


def _lines(docs: DataFrame) -> DataFrame:
    """(doc_id, position, line, line_id) of every line; line_id is null for blank ones."""
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("position", "raw"))
    filled = F.trim("raw") != ""
    lines = lines.select("doc_id", "position", F.when(filled, _normal(F.col("raw"))).alias("line"))
    return lines.withColumn("line_id", F.when(F.col("line").isNotNull(), F.xxhash64("line")))


def _shingle_hashes(lines: DataFrame) -> DataFrame:
    """(line_id, n_shingles, h0, h1, ...): the shingles of each line, STRIDE of them in a row."""
    # The length is taken first, so that no copy of the line travels with each of its pieces.
    counted = lines.select("line_id", "line", (F.length("line") - SHINGLE + 1).alias("n_shingles"))
    pieces = counted.select("line_id", "n_shingles", F.explode(
        F.regexp_extract_all("line", F.lit(f"(?s)(?=(.{{1,{STRIDE + SHINGLE - 1}}})).{{1,{STRIDE}}}"), F.lit(1))
    ).alias("piece")).where(F.length("piece") >= SHINGLE)
    # The last piece may hold fewer shingles; its first one then stands in for those missing.
    shingle = lambda i: F.when(F.length("piece") >= i + SHINGLE, F.substring("piece", i + 1, SHINGLE)).otherwise(
        F.substring("piece", 1, SHINGLE))
    return pieces.select("line_id", "n_shingles", *[F.hash(shingle(i)).alias(f"h{i}") for i in range(STRIDE)])


def _signatures(lines: DataFrame) -> DataFrame:
    """(bucket, id, mark) for each band of each distinct line.

    Equal lines are joined as one first, within each task and then across tasks.  Afterwards each
    line lies whole in one task, so its signature, longer than the line itself, is never shuffled.
    """
    distinct = lines.groupBy("line_id").agg(F.first("line").alias("line"))
    hashes = _shingle_hashes(distinct)
    smallest = hashes.groupBy("line_id").agg(*[
        F.min(F.least(*[F.col(f"h{i}").bitwiseXOR(F.lit(_mask(k))) for i in range(STRIDE)])).alias(f"m{k}")
        for k in range(BANDS * ROWS)])
    bands = F.array(*[F.xxhash64(F.lit(b), *[F.col(f"m{b * ROWS + r}") for r in range(ROWS)]) for b in range(BANDS)])
    mark = reduce(Column.bitwiseOR, [
        F.shiftleft(F.col(f"m{k}").bitwiseAND(1).cast("long"), k) for k in range(BANDS * ROWS)])
    return smallest.select(F.explode(bands).alias("bucket"), F.col("line_id").alias("id"), mark.alias("mark"))


def _marks_agree(a: Column, b: Column) -> Column:
    return F.bit_count(a.bitwiseXOR(b)) <= MARK_BITS


def _bitmaps(lines: DataFrame) -> DataFrame:
    """(id, sketch) of each distinct line: the hash cells that its shingles fill, and at most how many differ.

    A long line may repeat few shingles, so their number is also estimated from the filled
    cells (linear counting), with a margin of a fifth, far above the error of the estimate.
    """
    cells = _shingle_hashes(lines).select(
        "line_id", "n_shingles",
        *[F.shiftright(f"h{i}", 6).bitwiseAND(BITMAP_WORDS - 1).alias(f"w{i}") for i in range(STRIDE)],
        *[F.call_function("shiftleft", F.lit(1).cast("long"), F.col(f"h{i}").bitwiseAND(63)).alias(f"b{i}")
          for i in range(STRIDE)])

    def filled(word: int) -> Column:
        bits = [F.when(F.col(f"w{i}") == word, F.col(f"b{i}")).otherwise(0) for i in range(STRIDE)]
        return F.bit_or(reduce(Column.bitwiseOR, bits))

    words = [f"c{w}" for w in range(BITMAP_WORDS)]
    bitmaps = cells.groupBy("line_id").agg(F.max("n_shingles").alias("length"), *[
        filled(w).alias(name) for w, name in enumerate(words)])
    share = sum(F.bit_count(name) for name in words) / (64 * BITMAP_WORDS)
    estimate = F.when(share < 0.95, -F.log(1 - share) * (64 * BITMAP_WORDS * 1.2) + 16)
    return bitmaps.select(F.col("line_id").alias("id"),
                          F.struct(F.least("length", estimate).alias("n"), *words).alias("sketch"))


def _may_be_alike(similarity: float):
    def near(a: Column, b: Column) -> Column:
        """Two sets differ in at least as many shingles as cells; alike ones differ in a bounded number."""
        differing = sum(F.bit_count(a[f"c{w}"].bitwiseXOR(b[f"c{w}"])) for w in range(BITMAP_WORDS))
        return differing * (1 + similarity) <= (a["n"] + b["n"]) * (1 - similarity) + 1e-6
    return near


def line_groups(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(line_id, group_id) for distinct lines linked to another distinct line."""
    lines = _lines(docs).where("line_id is not null").select("line_id", "line")

    def of_ids(ids: DataFrame) -> DataFrame:
        return join_dimension(lines, stable_store(ids.distinct()), "line_id", "left_semi")

    def ends(pairs: DataFrame) -> DataFrame:
        return pairs.select(F.explode(F.array("a", "b")).alias("line_id"))

    def shingles(line: str) -> Column:
        """64-bit hashes stand for the shingles."""
        return F.array_distinct(F.transform(F.regexp_extract_all(
            line, F.lit(f"(?s)(?=(.{{{SHINGLE}}}))"), F.lit(1)), lambda x: F.xxhash64(x)))

    def verify(pairs: DataFrame) -> DataFrame:
        texts = stable_store(of_ids(ends(pairs)).groupBy("line_id").agg(F.first("line").alias("line")))
        # Texts travel to their pairs, not their shingles, which take many times the room.
        both = pairs.join(texts.toDF("a", "left"), "a").join(texts.toDF("b", "right"), "b")
        sets = both.select("a", "b", shingles("left").alias("left"), shingles("right").alias("right"))
        sets = sets.withColumn("common", F.size(F.array_intersect("left", "right")))
        return sets.where(F.col("common") >= similarity * (F.size("left") + F.size("right") - F.col("common"))).select(
            "a", "b")

    def sift(pairs: DataFrame) -> DataFrame:
        sketches = stable_store(_bitmaps(of_ids(ends(pairs))))
        both = pairs.join(sketches.toDF("a", "of_a"), "a").join(sketches.toDF("b", "of_b"), "b")
        return stable_store(both.where(_may_be_alike(similarity)(F.col("of_a"), F.col("of_b"))).select("a", "b"))

    return link_marked_rows(_signatures(lines), verify, _marks_agree, sift).toDF("line_id", "group_id")


def dedup_lines(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with repeated and nearly repeated lines taken out of ``text``.

    Of each group of alike lines, in one or many documents, the one with the smallest
    doc_id and then the first position stays.  A document that loses all its lines is a
    copy as a whole and goes; every other document stays with its columns, plus n_removed
    (long).  Blank lines, and null or empty texts, stay as they are.  Lines shorter than a
    shingle are alike only if equal, without regard to case and outer blanks.
    """
    lines = _lines(docs).drop("line")
    groups = stable_store(line_groups(docs, similarity))
    placed = lines.join(groups, "line_id", "left").select(
        "doc_id", "position", F.coalesce("group_id", "line_id").alias("group_id"))
    place = F.struct("doc_id", "position")
    repeated = (placed.where("group_id is not null").groupBy("group_id")
                .agg(F.min(place).alias("kept"), F.count("*").alias("n")).where("n > 1").drop("n"))
    marked = placed.join(repeated, "group_id", "left").select(
        "doc_id", "position", F.coalesce(F.col("kept") == place, F.lit(True)).alias("keep"),
        F.col("group_id").isNotNull().alias("filled"))
    changed = marked.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("position", "keep"))).alias("flags"),
        F.count_if(~F.col("keep")).alias("n_removed"),
        F.count_if(F.col("keep") & F.col("filled")).alias("n_left")).where("n_removed > 0")
    joined = join_dimension(docs, stable_store(changed), "doc_id")
    text = F.when(F.col("flags").isNull(), F.col("text")).otherwise(F.array_join(
        F.filter(F.split("text", "\n"), lambda _, i: F.get(F.col("flags"), i)["keep"]), "\n"))
    return (joined.where("n_left is null or n_left > 0").withColumn("text", text)
            .withColumn("n_removed", F.coalesce("n_removed", F.lit(0))).select(*docs.columns, "n_removed"))
