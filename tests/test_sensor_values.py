"""Sensor and message jobs against plain Python and pandas over the raw tables."""

from __future__ import annotations

import json
import math
from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from tessera.plans import messages, sensors
from tessera.sources.readings import MANY_PAYLOADS, READING_FIELDS
from tests_plain import plain_payload, plain_reading

FEATURES = ["temperature", "humidity", "pressure"]


@pytest.fixture(scope="module")
def history(spark, sf_test):
    """The history as a pandas table, decoded without Spark."""
    rows = [(b["batch_id"], pos, *plain_reading(item))
            for b in spark.read.parquet(f"{sf_test}/sensor_batches.parquet").collect()
            for pos, item in enumerate(plain_payload(b["payload"]) or [])]
    return pd.DataFrame(rows, columns=["batch_id", "pos", *READING_FIELDS])


@pytest.fixture(scope="module")
def topic(spark, sf_test):
    """The messages as a pandas table with the rule-based score, decoded without Spark."""
    rows = []
    for r in spark.read.parquet(f"{sf_test}/sensor_messages.parquet").collect():
        try:
            value = json.loads(bytes(r["value"]).decode())
        except ValueError:
            value = None
        rows.append((r["offset"], *plain_reading(value)))
    table = pd.DataFrame(rows, columns=["offset", *READING_FIELDS])
    table["score"] = (table["temperature"].clip(lower=0) / 200).clip(upper=1)
    return table


def test_alerts_and_batches(spark, sf_test, topic):
    alerts = topic[topic.score > 0.5]
    assert {r["offset"] for r in messages.alert_predictions(spark, sf_test).collect()} == set(alerts.offset)
    scored = topic[topic.score.notna()]
    want = scored.groupby(scored.offset // 1000).score.agg(["size", lambda s: 100 * (s > 0.5).mean()])
    got = {r["batchId"]: (r["count"], r["alertPct"]) for r in messages.scored_batch_metrics(spark, sf_test).collect()}
    assert set(got) == set(want.index)
    for batch, (count, share) in zip(want.index, want.to_numpy()):
        assert got[batch][0] == count and math.isclose(got[batch][1], share, abs_tol=1e-9)


def test_prediction_metrics(spark, sf_test, topic):
    labelled = topic[topic.score.notna() & topic.status.isin(["ALERT", "NORMAL"])]
    alert = labelled.status == "ALERT"
    rank = labelled.score.rank()
    auc = (rank[alert].sum() - alert.sum() * (alert.sum() + 1) / 2) / (alert.sum() * (~alert).sum())
    row = messages.prediction_metrics(spark, sf_test).first()
    assert row["rows"] == len(labelled) and math.isclose(row["auc"], auc, rel_tol=1e-9)
    assert math.isclose(row["accuracy"], ((labelled.score > 0.5) == alert).mean(), rel_tol=1e-9)


def test_temperature_integrals(spark, sf_test, topic):
    readings = topic.dropna(subset=["sensor_id", "temperature", "ts"]).drop_duplicates(["sensor_id", "ts", "temperature"])
    readings = readings.sort_values(["ts", "temperature"])
    want = {}
    for key, group in readings.groupby(["sensor_id", readings.ts.dt.date]):
        hours = (group.ts - pd.Timestamp(key[1])).dt.total_seconds() / 3600
        want[key] = len(group), np.trapezoid(group.temperature, hours)
    rows = messages.sensor_temperature_integral(spark, sf_test).collect()
    assert len(rows) == len(want)
    for r in rows:
        count, area = want[r["sensor_id"], r["day"]]
        assert r["readings"] == count and math.isclose(r["integral"], area, rel_tol=1e-6, abs_tol=1e-6)


def test_alert_episodes(spark, sf_test, topic):
    used = topic[topic.status.isin(["ALERT", "NORMAL"])].dropna(subset=["sensor_id", "ts"])
    want = []
    for sensor, of_sensor in used.groupby("sensor_id"):
        current = None
        for ts, moment in of_sensor.groupby("ts"):
            alerts = moment[moment.status == "ALERT"]
            if len(alerts):
                if current is None:
                    current = [sensor, ts, ts, 0, [], None]
                    want.append(current)
                current[2], current[3] = ts, current[3] + 1
                current[4] += alerts.temperature.dropna().tolist()
            elif current:
                current[5], current = ts, None
    rows = messages.sensor_alert_episodes(spark, sf_test).collect()
    assert max(r["moments"] for r in rows) > 1
    assert sorted(tuple(r)[:3] for r in rows) == [tuple(w[:3]) for w in want]
    assert {tuple(r) for r in rows} == {(*w[:4], max(w[4], default=None), w[5]) for w in want}


def test_statistics_by_class(spark, sf_test, history):
    known = history[history.status.isin(["ALERT", "NORMAL"])]
    for r in sensors.sensor_feature_welch(spark, sf_test).collect():
        a, n = (known[known.status == s][r["feature"]].dropna() for s in ("ALERT", "NORMAL"))
        assert (r["n_alert"], r["n_normal"]) == (len(a), len(n))
        t = (a.mean() - n.mean()) / math.sqrt(a.var() / len(a) + n.var() / len(n))
        assert math.isclose(r["t"], t, rel_tol=1e-6)
    for r in sensors.sensor_describe_by_status(spark, sf_test).collect():
        values = known[known.status == r["status"]][r["feature"]].dropna()
        assert r["count"] == len(values) and math.isclose(r["mean"], values.mean(), rel_tol=1e-9)
    for r in sensors.sensor_feature_quantiles(spark, sf_test).collect():
        values = known[known.status == r["status"]][r["feature"]].dropna()
        for name, q in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75), ("q99", 0.99)):
            assert (values < r[name]).mean() - 0.01 <= q <= (values <= r[name]).mean() + 0.01


def test_profile_by_sensor_and_features(spark, sf_test, history):
    by_sensor = history.dropna(subset=["sensor_id"]).groupby("sensor_id")
    rows = sensors.sensor_profile_by_sensor(spark, sf_test).collect()
    assert len(rows) == by_sensor.ngroups
    for r in rows:
        own = by_sensor.get_group(r["sensor_id"])
        assert (r["readings"], r["alert"]) == (len(own), (own.status == "ALERT").sum())
    packed = sensors.feature_assembly(spark, sf_test).toPandas().sort_values(["batch_id", "pos"])
    want = history.sort_values(["batch_id", "pos"])[FEATURES].to_numpy(float)
    assert np.array_equal(np.array(packed.features.tolist()), want, equal_nan=True)
    assert (packed.complete.to_numpy() == ~np.isnan(want).any(axis=1)).all()


# Made-up values: text after the end, a leading line break, text that looks like an object.
ODD_ARRAYS = {'[{"sensor_id":1}] junk': None, '[{"sensor_id":1}][{"sensor_id":2}]': None,
              '\n [{"sensor_id":1}]': [1], '[{"sensor_id":1}, 5, "{\\"sensor_id\\":7}", {"sensor_id":2}]': [1, None, None, 2]}


def test_each_message_is_parsed_once(spark, sf_small):
    plan = messages.message_decode(spark, sf_small)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1


def test_long_histories_are_parsed_by_many_tasks(spark, scratch_dir):
    def tasks(payloads):
        # Made-up payloads of one reading each, all in one file.
        batches = spark.range(payloads).selectExpr("id batch_id", """'[{"sensor_id":1}]' payload""")
        batches.coalesce(1).write.parquet(f"{scratch_dir}/{payloads}/sensor_batches.parquet")
        readings = sensors.history_readings(spark, f"{scratch_dir}/{payloads}")
        assert readings.where("sensor_id = 1").select("batch_id").distinct().count() == payloads
        return readings.rdd.getNumPartitions()

    assert tasks(MANY_PAYLOADS - 1) == 1 < tasks(MANY_PAYLOADS)
