"""Parsing and validating raw scoring requests.

A request body is JSON text ``{"records": [{feature: number, ...}, ...], "threshold": x}``.
Bodies are parsed with ``from_json`` into maps of text values, so a number written as a
string and a plain number read the same way; a value that does not cast to a number
marks the request as invalid. All of it is column expressions; records are exploded
with their position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wearcast import spec
from wearcast.operators.scoring import LinearModel, decide

BODY_SCHEMA = T.StructType([
    T.StructField("records", T.ArrayType(T.MapType(T.StringType(), T.StringType()))),
    T.StructField("threshold", T.StringType()),
    T.StructField("_corrupt", T.StringType()),
])

# Standard JSON only: no single quotes and no NaN or Infinity.
JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt", "allowSingleQuotes": "false",
                "allowNonNumericNumbers": "false"}
_NUMBER = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def number(text: Column) -> Column:
    """The finite number that a text spells out in digits; null for anything else."""
    value = F.when(text.rlike(_NUMBER), text.try_cast("double"))
    return F.when(F.abs(value) < float("inf"), value)


def parse_requests(requests: DataFrame, model: LinearModel, dedupe: bool = True) -> DataFrame:
    """One row per distinct request_id with the parsed body, threshold and a rejection reason
    (null when accepted). Redelivered copies of a request count once."""
    once = requests.dropDuplicates(["request_id"]) if dedupe else requests
    parsed = once.withColumn("_b", F.from_json(F.col("body"), BODY_SCHEMA, JSON_OPTIONS))
    # from_json stops at the end of the first value.  As the first element of a list, a valid body is followed by
    # whatever the list goes on with; one that holds more, or closes the list itself, fails one of these.
    def list_length(rest: str) -> Column:
        return F.json_array_length(F.concat(F.lit("["), F.col("body"), F.lit(rest)))

    one_value = F.coalesce((list_length("]") == 1) & (list_length(", 0]") == 2), F.lit(False))
    thr_text = F.col("_b.threshold")
    thr = number(thr_text)
    records = F.col("_b.records")
    bad_value = F.exists(records, lambda r: _any_non_numeric(r, model.features))
    reason = (F.when(F.col("_b").isNull() | F.col("_b._corrupt").isNotNull() | ~one_value,
                     F.lit("invalid json"))
              .when(records.isNull() | (F.size(records) == 0), F.lit("no records"))
              .when(thr_text.isNotNull() & (thr.isNull() | (thr < 0) | (thr > 1) | F.isnan(thr)),
                    F.lit("threshold outside [0, 1]"))
              .when(bad_value, F.lit("non-numeric field")))
    return parsed.select("request_id", "received_at", "body", records.alias("records"),
                         thr.alias("threshold"), reason.alias("reason"))


def _any_non_numeric(record: Column, features) -> Column:
    cond = F.lit(False)
    for f in features:
        v = record.getItem(f)
        cond = cond | (v.isNotNull() & number(v).isNull())
    return cond


def rejected(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select("request_id", "received_at", "reason", "body")


def align_records(parsed: DataFrame, model: LinearModel, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per record of accepted requests: request_id, record_no, the model's inputs in
    model order (null when absent or null); unknown fields are dropped.  ``keep`` names further
    columns of the request to carry along."""
    ok = parsed.where(F.col("reason").isNull())
    x = ok.select("request_id", "threshold", *keep, F.posexplode("records").alias("record_no", "_r"))
    return x.select("request_id", F.col("record_no").cast("int").alias("record_no"), "threshold", *keep,
                    *[number(F.col("_r").getItem(f)).alias(f) for f in model.features])


def score_aligned(aligned: DataFrame, model: LinearModel,
                  default_threshold: float = spec.DEFAULT_THRESHOLD) -> DataFrame:
    """proba, pred and message per aligned record; missing inputs take the fill value."""
    from wearcast.operators.scoring import probability

    scored = aligned.withColumn("proba", probability(model, impute_nonfinite=False))
    thr = F.coalesce(F.col("threshold"), F.lit(default_threshold))
    pred, message = decide(F.col("proba"), thr)
    return scored.withColumn("threshold", thr).withColumn("pred", pred).withColumn("message", message)
