"""Corpus operators on small tables, against brute force, round trips and held-out labels."""

import hashlib
import os
import re
import textwrap
from itertools import combinations

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from wearcast.llm import (
    bpe,
    decontamination,
    embedding_dedup,
    language_id,
    line_dedup,
    linking,
    ngram_join,
    pii,
    quality,
    queries,
    token_shards,
)

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_RANKS)
DOCS = "doc_id long, text string"


def components(ids, links):
    """Smallest id reachable from each id."""
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, j) for j in range(101, 140)] + [(7, 7), (200, 201), (201, 200)]
    found = dict(linking.connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    want = components({i for pair in links for i in pair}, links)
    assert found == {i: r for i, r in want.items()}
    assert linking.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def shingles(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + n]) for i in range(max(len(words) - n + 1, min(len(words), 1)))}


@pytest.mark.parametrize(("words", "similarity", "percent"), [(3, "0.9", 90), (5, "0.8", 80)])
def test_similar_documents_match_brute_force(spark, tiny, odd, words, similarity, percent):
    for folder in (tiny, odd):
        docs = spark.read.parquet(f"{folder}/documents.parquet")
        sets = {r["doc_id"]: shingles(r["text"], words) for r in docs.select("doc_id", "text").collect()}
        links = [(a, b) for a, b in combinations([i for i, s in sets.items() if s], 2)
                 if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
        want = components(sets, links)
        found = ngram_join.similar_groups(docs, words, similarity).collect()
        assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {
            i: (len(s), want[i]) for i, s in sets.items()}


def test_similar_documents_of_odd_rows(spark):
    rows = [(5, "a b c d e f"), (3, "A  b\tc d e f"), (9, None), (8, ""), (7, "  "), (2, "a b"), (1, "a b"), (4, "b a")]
    found = ngram_join.similar_groups(spark.createDataFrame(rows, DOCS), 3, "0.9").collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {5: 3, 3: 3, 9: 9, 8: 8, 7: 7, 2: 1, 1: 1, 4: 4}
    assert ngram_join.similar_groups(spark.createDataFrame([], DOCS)).count() == 0


def test_line_dedup_keeps_the_first_of_alike_lines(spark):
    long = "the quick brown fox jumps over the lazy dog and runs far away from here"
    rows = [(1, f"{long}\n\nsame\nown line of the first", 0), (2, f"{long}s\nSAME \nown words of the second", 0),
            (3, long.upper(), 0), (4, None, 0), (5, "", 0), (6, "same\nsame", 0), (7, "x\nx", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_removed int")
    found = {r["doc_id"]: r["text"] for r in line_dedup.dedup_lines(docs.drop("n_removed")).collect()}
    assert found == {1: rows[0][1], 2: "own words of the second", 4: None, 5: "", 7: "x"}
    assert line_dedup.dedup_lines(docs.drop("n_removed").limit(0)).count() == 0


def test_short_lines_with_one_edit_are_alike(spark):
    line = "the ferry leaves the northern harbour at nine every day"
    rows = [(1, f"{line}\nfirst"), (2, f"{line.replace('harbour', 'harbor')}\nsecond"),
            (3, f"{line.replace('nine', 'nixe')}\nthird"), (4, "the ferry leaves from another town than that\nfourth")]
    found = {r["doc_id"]: r["text"] for r in line_dedup.dedup_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert found == {1: rows[0][1], 2: "second", 3: "third", 4: rows[3][1]}


def test_bitmaps_never_rule_out_alike_lines(spark):
    random = np.random.default_rng(3)
    letters = np.array(list("abcdefghijklmnopqrstuvwxyzé "))
    lines = ["abcdefgh", "x" * 5000, "x" * 60]
    for size in (20, 60, 200, 1000, 6000):
        line = "".join(random.choice(letters, size)).strip().ljust(size, "z")
        lines += [line, line[:int(size * 0.9)], line[:size // 2], (line[:200] + " ") * 30]
    size = line_dedup.SHINGLE
    sets = [{line[i:i + size] for i in range(len(line) - size + 1)} for line in lines]
    table = spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")
    maps = line_dedup._bitmaps(table).cache()
    near = line_dedup._may_be_alike(0.8)(F.col("l.sketch"), F.col("r.sketch"))
    passed = {(r[0], r[1]) for r in maps.alias("l").join(maps.alias("r"), F.col("l.id") < F.col("r.id"))
              .where(near).select("l.id", "r.id").collect()}
    share = {(i, j): len(sets[i] & sets[j]) / len(sets[i] | sets[j]) for i, j in combinations(range(len(lines)), 2)}
    alike = {pair for pair, s in share.items() if s >= 0.8}
    assert len(alike) > 5 and alike <= passed
    # Very small sets fall within the margin and very large ones fill their bitmaps: the exact check decides those.
    middle = {i for i, s in enumerate(sets) if 50 <= len(s) <= 1000}
    assert not any(share[i, j] < 0.3 for i, j in passed if {i, j} <= middle)


def test_bpe_equals_the_reference_tokenizer_and_round_trips(spark, odd):
    with open(RANKS, "rb") as file:
        ranks = bpe.parse_ranks(file.read())
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    extra = [(-1, None), (-2, ""), (-3, " a  b \n\n c\t\td "), (-4, "naïve 日本語 🙂🏽 don't"), (-5, "ab" * 3000)]
    docs = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").union(
        spark.createDataFrame(extra, DOCS))
    rows = bpe.decode(bpe.encode(docs, RANKS), RANKS).collect()
    for row in rows:
        assert row["token_ids"] == library.encode_ordinary(row["text"] or "")
        assert row["decoded"] == (row["text"] or "")
    digests = {r["doc_id"]: r for r in bpe.round_trip_digests(docs, RANKS).collect()}
    for row in rows:
        ids = " ".join(map(str, row["token_ids"]))
        assert digests[row["doc_id"]]["ids_sha256"] == hashlib.sha256(ids.encode()).hexdigest()
        assert digests[row["doc_id"]]["decoded_sha256"] == hashlib.sha256((row["text"] or "").encode()).hexdigest()


def test_streaming_decode_holds_back_split_characters():
    ranks = {bytes((i,)): i for i in range(256)}
    parts = list(bpe.Tokenizer(ranks).decode_stream("é🙂".encode(), step=1))
    assert [p for p in parts if p] == ["é", "🙂"]


def test_languages_are_learned(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    found = queries.document_languages(spark, sf001).join(docs, "doc_id").where("held_out").collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in found]) > 0.95
    model = language_id.fit(spark.createDataFrame([("the cat", "en"), ("der Hund", "de")], "text string, lang string"))
    odd = language_id.predict(spark.createDataFrame([(1, None), (2, "12 !"), (3, ""), (4, "the")], DOCS), model)
    assert {r["doc_id"]: (r["lang_pred"], r["score"] > 0) for r in odd.collect()} == {
        1: ("und", False), 2: ("und", False), 3: ("und", False), 4: ("en", True)}


def test_reordered_benchmark_passages_are_found(spark):
    first, second = "one two three four five six seven", "eight nine ten eleven twelve thirteen"
    items = spark.createDataFrame([(1, f"{first} {second}"), (2, "short one"), (3, None)], "item_id long, text string")
    rows = [(1, f"x y {second.upper()}, z and {first}!"), (2, f"only {first[:18]}"), (3, None), (4, ""),
            (5, "entirely different words stand in this text")]
    found = decontamination.find_leaks(spark.createDataFrame(rows, DOCS), items).collect()
    assert [(r["doc_id"], r["item_id"], r["coverage"], r["n_tiles"]) for r in found] == [(1, 1, 1.0, 2)]


def test_items_that_repeat_themselves_are_found(spark):
    item = " ".join(["row row your boat"] * 8)
    docs = spark.createDataFrame([(1, f"they sang {item} all day"), (2, "row row your boat, they sang")], DOCS)
    found = decontamination.find_leaks(docs, spark.createDataFrame([(7, item)], "item_id long, text string")).collect()
    assert [(r["doc_id"], r["item_id"], r["coverage"]) for r in found] == [(1, 7, 1.0)]


def test_embedding_links_match_all_pairs(spark, odd):
    random = np.random.default_rng(3)
    base = random.normal(size=(40, 64))
    near = np.repeat(base, 6, 0) + random.normal(size=(240, 64)) * 0.14
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(near)]
    rows += [(900, rows[0][1], 0), (901, None, 0), (902, [0.0] * 64, 0), (903, [float("nan")] * 64, 0),
             (904, [None] * 64, 0), (905, rows[0][1], None), (906, [], 0)]
    found = embedding_dedup.near_duplicates(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, label in rows[:241]}
    label = {i: x for i, _, x in rows}
    links = [(a, b) for a, b in combinations(unit, 2) if label[a] == label[b] and unit[a] @ unit[b] >= 0.98]
    want = components([i for i, *_ in rows], links)
    assert len(links) > 100
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in found} == {
        i: (sum(i in pair for pair in links), want[i]) for i in want}


def test_personal_data_spans(spark):
    # All values are made up for this test; the card and account numbers only pass their checksums.
    text = ("é mail a.b@c.example.org, ip 10.0.0.255 or 10.0.0.256; card 4111 1111 1111 1111 and 4111111111111112;"
            " call +1 (555) 010-9999. IBAN DE89 3704 0044 0532 0130 00.")
    rows = {r["doc_id"]: r for r in pii.span_summary(spark.createDataFrame(
        [(1, text), (2, None), (3, ""), (4, "1" * 50_000)], DOCS)).collect()}
    assert [rows[1][f"n_{k}"] for k in ("email", "ip", "card", "phone")] == [1, 1, 1, 1]
    spans = [s.split(":") for s in rows[1]["spans"].split(",")]
    assert [(k, text[int(a):int(b)]) for k, a, b in spans] == [
        ("email", "a.b@c.example.org"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"),
        ("phone", "+1 (555) 010-9999"), ("iban", "DE89 3704 0044 0532 0130 00")]
    base = ",".join(rows[1]["spans"].split(",")[:4])
    assert rows[1]["base_sha256"] == hashlib.sha256(base.encode()).hexdigest()
    assert all(rows[i]["spans"] == "" for i in (2, 3, 4))


def test_account_numbers_end_at_the_length_of_their_country(spark):
    # Published sample numbers in a text made up for this test.
    numbers = ["DE89 3704 0044 0532 0130 00", "GB29 NWBK 6016 1331 9268 19", "NO93 8601 1117 947", "DE89370400440532013000"]
    text = "{} BIC COBADEFF, {} {} 2024 and {} EUR; not DE88 3704 0044 0532 0130 00".format(*numbers)
    spans = pii.find_spans(spark.createDataFrame([(1, text)], DOCS)).where("kind = 'iban'").orderBy("start").collect()
    assert [text[r["start"]:r["end"]] for r in spans] == numbers


def test_quality_on_held_out_labels(spark, tiny, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    found = queries.document_quality(spark, sf001)
    assert found.where("score is null or score < 0 or score > 1").count() == 0
    held = found.where("held_out").join(labels.where("quality is not null"), "doc_id").collect()
    assert np.mean([r["predicted"] == r["quality"] for r in held]) > 0.95
    stats = quality.with_statistics(spark.createDataFrame([(1, None), (2, ""), (3, "word")], DOCS))
    empty = quality.fit(stats.withColumn("quality", F.lit(None).cast("int")))
    assert [r["score"] for r in quality.score(stats, empty).collect()] == [0.5] * 3


def test_training_order_is_a_permutation_and_resumes(spark, tiny, tmp_path):
    for n in (1, 2, 5, 1000):
        assert sorted(token_shards.training_slots(np.arange(n), n, 7)) == list(range(n))
    docs = spark.read.parquet(f"{tiny}/documents.parquet")
    sequences = token_shards.token_sequences(docs, RANKS, length=64)
    ordered = token_shards.in_training_order(sequences, key=1, per_shard=500).cache()
    rows = ordered.orderBy("slot").collect()
    assert [r["slot"] for r in rows] == list(range(len(rows)))
    folder = f"file://{tmp_path}/shards"
    written = token_shards.write_shards(ordered, folder).collect()
    assert sum(r["records"] for r in written) == len(rows)
    assert list(token_shards.read_from(folder, 700, 128, per_shard=500)) == [bytes(r["tokens"]) for r in rows[700:]]
    assert token_shards.in_training_order(token_shards.token_sequences(docs.limit(0), RANKS), 1).count() == 0


def test_training_sequences_are_written_to_shards(spark, tiny):
    rows = queries.training_sequences(spark, tiny).orderBy("slot").collect()
    folder, names = rows[0]["path"].rsplit("/", 1)[0], {r["path"].rsplit("/", 1)[1] for r in rows}
    assert names == {"shard-000000.bin"}
    records = list(token_shards.read_from(folder, 0, len(rows[0]["tokens"])))
    assert records == [bytes(r["tokens"]) for r in rows]
    sequences = token_shards.token_sequences(spark.read.parquet(f"{tiny}/documents.parquet"), RANKS)
    assert sorted(records) == sorted(bytes(r["tokens"]) for r in sequences.collect())
    empty = token_shards.in_training_order(sequences.limit(0), 1)
    assert token_shards.through_shards(empty, f"{folder}-empty").count() == 0


def test_rows_with_unlike_marks_never_become_candidates(spark):
    """One bucket of 60 rows in three groups: only rows of one group are compared, and each group is found."""
    members = spark.createDataFrame([(7, i, i % 3) for i in range(60)], "bucket long, id long, mark long")
    seen = []

    def verify(pairs):
        seen.extend((r["a"], r["b"]) for r in pairs.collect())
        return pairs

    found = dict(linking.link_marked_rows(members, verify, lambda a, b: a == b, lambda pairs: pairs).collect())
    assert found == {i: i % 3 for i in range(60)}
    assert seen and all(a < b and a % 3 == b % 3 for a, b in seen)


def test_marks_of_alike_lines_agree(spark):
    random = np.random.default_rng(5)
    letters = np.array(list("abcdefghijklmnopqrstuvwxyz "))
    lines = ["".join(random.choice(letters, size)) for size in (60, 120, 250, 250, 600) for _ in range(20)]
    edited = [line[:len(line) // 2] + "#" + line[len(line) // 2 + 1:] for line in lines]
    table = spark.createDataFrame(list(enumerate(lines + edited)), "line_id long, line string")
    marks = dict(line_dedup._signatures(table).select("id", "mark").distinct().collect())
    pairs = [(marks[i], marks[i + len(lines)]) for i in range(len(lines))]
    unlike = [(marks[i], marks[i + 1]) for i in range(len(lines) - 1)]
    differing = spark.createDataFrame(pairs + unlike, "a long, b long").select(
        line_dedup._marks_agree(F.col("a"), F.col("b"))).collect()
    assert all(r[0] for r in differing[:len(pairs)])
    assert sum(r[0] for r in differing[len(pairs):]) < len(unlike) / 10
