"""Fill-in-the-middle against a plain per-text version."""

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from wearcast.llm import fill_middle

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
ODD_TEXTS = ["", " ", "\n\n", "one", " one", "one ", "one  two\tthree \r\n", "é à ü 日本語 text 🙂 end", "x" * 5000 + " y",
             "a <P> b", "<S>", "c<M>", "ends with <", "<P", "> < S > <", "non breaking space", "\x00 zero \x1f",
             " ".join(f"word{i}" for i in range(3000)), None]


def rearranged(doc_id, text, seed=42, share=50, suffix_first=80):
    text = text or ""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    if not text or any(m in text for m in fill_middle.MARKERS) or h[2] % 100 >= share:
        return len(units), "plain", None, None, text
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < suffix_first:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def check(docs, **options):
    rows = (fill_middle.rearrange(docs, **options)
            .withColumn("back", fill_middle.restore(F.col("fim.output"), F.col("fim.form"))).collect())
    for row in rows:
        assert tuple(row.fim) == rearranged(row.doc_id, row.text, **options)
        assert row.back == (row.text or "")
    return rows


@pytest.mark.parametrize("options", [{}, {"share": 100, "suffix_first": 0}, {"share": 100, "seed": 7}])
def test_odd_texts(spark, options):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(ODD_TEXTS * 9)] + [(None, "no id at all"), (3, "one")],
                                 "doc_id long, text string")
    rows = check(docs, **options)
    assert len(rows) == docs.count()
    assert {r.fim.form for r in rows} == {"plain", *(["psm", "spm"] if options.get("suffix_first", 80) else ["psm"])}


def test_whole_tables(spark, tiny, odd):
    for folder in (tiny, odd):
        check(spark.read.parquet(f"{folder}/documents.parquet"))


def test_empty_table_and_clashing_name(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, fim int")
    assert fill_middle.rearrange(docs).count() == 0
    assert fill_middle.rearrange(docs).columns == ["doc_id", "text", "fim"]


def test_outputs_without_markers_are_plain(spark):
    rows = spark.createDataFrame([("no marker", "psm"), (None, "spm"), ("<P>a<M>b", "psm"), ("x", None)],
                                 "output string, form string")
    back = [r[0] for r in rows.select(fill_middle.restore(F.col("output"), F.col("form"))).collect()]
    assert back == ["no marker", "", "<P>a<M>b", "x"]


def test_markers_that_could_be_confused_are_refused(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    for markers in (("<P>", "<P>", "<M>"), ("", "<S>", "<M>"), ("<<", "<S>", "<M>")):
        with pytest.raises(ValueError, match="markers"):
            fill_middle.rearrange(docs, markers=markers)
    other = ("[pre]", "[suffix]", "[mid]")
    rows = fill_middle.rearrange(docs.selectExpr("doc_id", "'a b c d e' AS text"), share=100, markers=other)
    assert rows.select(fill_middle.restore(F.col("fim.output"), F.col("fim.form"), other)).first()[0] == "a b c d e"
