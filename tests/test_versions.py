"""Timing files by version, published models, weekly retraining, drift and replays."""

from __future__ import annotations

import datetime as dt
import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from oracle import assert_same_rows, duckdb_connection
from tessera.functions.calendar import utc_date
from tessera.plans import drift, messages, retraining, scaling, sensors
from tessera.sources.timing import read_timing_csv


def test_timing_comparison_matches_sql(spark, sf_test):
    rows = scaling.timing_version_comparison(spark, sf_test)
    assert rows.count() > 5
    assert_same_rows(rows, duckdb_connection(sf_test), scaling.TIMING_VERSION_COMPARISON_SQL, rel=1e-12, abs_tol=0)


def test_timing_files_are_read_by_their_headers(spark, scratch_dir):
    files = {"a.csv": "Threads,MinTime(s),FuncCalls,Integrand\n2, 1.5, 10, 7.25\n",
             "b.csv": "FuncCalls,Ranks,MinTime(s)\r\n10, 2, 1.5\r\n", "c.csv": "MinTime(s),Integrand,Threads\nnan,7.25,2\n\n"}
    for name, text in files.items():
        with open(f"{scratch_dir}/{name}", "w", newline="") as file:
            file.write(text)
    rows = {r["source"][-5:]: tuple(r)[1:] for r in read_timing_csv(spark, scratch_dir).collect()}
    assert rows == {"a.csv": (2, 1.5, 10, 7.25), "b.csv": (2, 1.5, 10, None), "c.csv": (2, None, None, 7.25)}


def plain_distance(live, old):
    points = np.concatenate([live, old])
    return max(abs((live <= x).mean() - (old <= x).mean()) for x in points)


def test_drift_is_the_greatest_distance(spark, sf_small):
    history = sensors.history_readings(spark, sf_small).toPandas()
    live = messages.decoded_messages(spark, sf_small).withColumn("day", utc_date("kafka_ts")).toPandas()
    rows = drift.sensor_feature_drift(spark, sf_small).collect()
    assert len(rows) == sum(live[f][live[f].notna()].groupby(live.day).ngroups for f in drift.FEATURES)
    for r in rows:
        own, old = live[r["feature"]][live.day == r["day"]].dropna(), history[r["feature"]].dropna()
        assert (r["live_n"], r["history_n"]) == (len(own), len(old))
        assert np.allclose([r["live_mean"], r["history_mean"], r["distance"]],
                           [own.mean(), old.mean(), plain_distance(own.to_numpy(), old.to_numpy())], rtol=1e-9)
    day = F.lit(dt.date(2025, 1, 1))
    same = sensors.history_readings(spark, sf_small)
    assert {r["distance"] for r in drift.distribution_distance(same.union(same), same, day).collect()} == {0.0}
    alone = drift.distribution_distance(same.limit(0), same, day).collect()
    assert {(r["history_n"], r["history_mean"], r["distance"]) for r in alone} == {(0, None, None)}
