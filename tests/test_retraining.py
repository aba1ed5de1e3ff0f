"""Retraining over time, and models scored after saving and loading."""

import json

import pytest
from wearcast.plans import model_queries
from wearcast.plans.prepared import LABEL, split_features


def test_cross_validation_stores_only_what_it_fits_on(spark, monkeypatch):
    stored, store = [], model_queries.rewritten
    monkeypatch.setattr(model_queries, "rewritten", lambda df, name: stored.append(set(df.columns)) or store(df, name))
    table = spark.range(60).selectExpr("id AS machineID", "id AS datetime", "double(id % 7) AS x", "1.5 AS unused",
                                       f"int(id % 3 = 0) AS {LABEL}")
    model_queries.cross_validate(table, ["x"], (0.1,))
    assert stored == [{"machineID", "datetime", "x", LABEL, "fold"}]
