"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust the score.

All work is done by DataFrame expressions.  The texts themselves are never shuffled: only
the matches leave the scan, with the text just before them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Countries by the length of their account numbers (IBAN), including those that use them without being registered.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST",
    26: "DZ IR IS TR",
    27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}
# The length is fixed, so that words or numbers after an account number are not taken for a part of it.
_IBAN = "|".join(f"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?:\\x20?[A-Z0-9]){{{length - 4}}}"
                 for length, codes in IBAN_COUNTRIES.items())

# Kind, pattern, a text that every match holds (to skip texts early), score without
# context, and context words.  The patterns match what a plain left-to-right search for the
# described form would; the look-behinds and possessive repeats only keep them linear in long texts.
KINDS = [
    ("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@",
     0.9, "mail|contact|write to"),
    ("ip", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", ".", 0.6, r"\bip\b|address|host|server|login"),
    ("card", r"[0-9](?:[\x20-]?[0-9])++", "", 0.8, "card|visa|credit|debit|payment"),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "+", 0.7, "phone|call|tel|mobile|fax"),
    ("iban", rf"(?<![A-Za-z0-9])(?:{_IBAN})(?![A-Za-z0-9])", "", 0.9, "iban|account|bank"),
]
BASE_KINDS = 4
# Characters before a match in which context words count, and what they add to the score.
CONTEXT_CHARS, CONTEXT_BONUS = 40, 0.1


def _iban_checks(code: Column) -> Column:
    """Mod-97 check: first four characters last, letters as 10 to 35, remainder 1."""
    turned = F.concat(F.substring(code, 5, 40), F.substring(code, 1, 4))
    digits = F.array_join(F.transform(F.split(turned, ""), lambda c: F.conv(c, 36, 10)), "")
    return F.aggregate(F.split(digits, ""), F.lit(0), lambda rest, d: (rest * 10 + d.cast("int")) % 97) == 1


def _confirmed(kind: Column, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    # A part too long for the cast is null; leading zeros do not change its value.
    small = F.forall(F.split(match, r"\."), lambda p: F.coalesce(
        F.regexp_replace(p, "^0+(?=[0-9])", "").try_cast("int") <= 255, F.lit(False)))
    return (F.when(kind == "email", True)
            .when(kind == "ip", small)
            .when(kind == "card", F.length(digits).between(16, 19) & F.call_function("luhn_check", digits))
            .when(kind == "phone", F.length(digits).between(8, 15))
            .otherwise(_iban_checks(F.replace(match, F.lit(" "), F.lit("")))))


def find_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, kind, kind_order, start, end, score) of every confirmed span.

    start and end count characters from 0, end exclusive.  Matches of one kind do not
    overlap; those of different kinds may.  Null and empty texts have none.
    """
    found = []
    for order, (kind, pattern, holds, score, context) in enumerate(KINDS):
        may_match = F.contains("text", F.lit(holds)) if holds else F.col("text").rlike("[0-9][ -]?[0-9]")
        gaps = F.transform(F.split("text", pattern, -1), lambda gap: F.struct(
            F.length(gap).alias("gap"), F.right(gap, F.lit(CONTEXT_CHARS)).alias("before")))
        found.append(F.when(may_match, F.struct(
            F.lit(order).alias("kind_order"), F.lit(kind).alias("kind"), F.lit(score).alias("score"),
            F.lit(context).alias("context"), gaps.alias("gaps"),
            F.regexp_extract_all("text", F.lit(f"({pattern})"), F.lit(1)).alias("matches"))))
    kinds = docs.select("doc_id", F.explode(F.array(*found)).alias("k")).select("doc_id", "k.*").where(
        "size(matches) > 0")
    matches = kinds.select("doc_id", "kind_order", "kind", "score", "context",
                           F.posexplode(F.arrays_zip("gaps", "matches")).alias("number", "m")).select(
        "doc_id", "kind_order", "kind", "score", "context", "number", "m.gaps.gap", "m.gaps.before",
        F.col("m.matches").alias("match")).where("match is not null")
    so_far = Window.partitionBy("doc_id", "kind_order").orderBy("number")
    end = F.sum(F.col("gap") + F.length("match")).over(so_far)
    near = F.expr("lower(before) rlike context")
    return (matches.withColumn("end", end).withColumn("start", F.col("end") - F.length("match"))
            .where(_confirmed(F.col("kind"), F.col("match")))
            .select("doc_id", "kind", "kind_order", "start", "end",
                    (F.col("score") + F.when(near, CONTEXT_BONUS).otherwise(0.0)).alias("score")))


def span_summary(docs: DataFrame) -> DataFrame:
    """One row per document: counts of the four base kinds, a digest of their spans, all spans, and the top score.

    base_sha256 digests ``kind:start:end`` of the base kinds, by kind in the order of KINDS
    and then start, joined by commas; spans lists every kind the same way.
    """
    spans = find_spans(docs)
    kinds = [k for k, *_ in KINDS[:BASE_KINDS]]
    listed = F.sort_array(F.collect_list(F.struct("kind_order", "start", F.concat_ws(
        ":", "kind", "start", "end").alias("span"))))
    grouped = spans.groupBy("doc_id").agg(
        *[F.count_if(F.col("kind") == k).alias(f"n_{k}") for k in kinds],
        listed.alias("listed"), F.max("score").alias("top_score"))
    base = F.filter("listed", lambda s: s["kind_order"] < BASE_KINDS)
    joined = lambda spans: F.coalesce(F.array_join(F.transform(spans, lambda s: s["span"]), ","), F.lit(""))
    return docs.select("doc_id").join(grouped, "doc_id", "left").select(
        "doc_id", *[F.coalesce(f"n_{k}", F.lit(0)).cast("long").alias(f"n_{k}") for k in kinds],
        F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("listed")).alias("spans"), "top_score")
