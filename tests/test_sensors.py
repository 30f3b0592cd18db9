"""Sensor payloads, history files, topic messages, models and streams."""

from __future__ import annotations

import json
import math

import pytest
from pyspark.sql import functions as F
from tessera.plans import messages as M
from tessera.plans import sensors as S
from tessera.sources.readings import (READING_FIELDS, READING_SCHEMA, decode_messages,
                                      explode_json_payloads,
                                      unparseable_payloads)
from tests_plain import plain_payload, plain_reading

# Made-up payloads for the test: junk, a cut-off array, an object instead of an array,
# numbers as strings, an id like "S-12", a non-ISO time, a non-object element.
ODD_PAYLOADS = [
    (1, "b/1.json", '[{"sensor_id":1,"temperature":"23.5","humidity":50,"pressure":1000.5,'
                    '"status":"NORMAL","ts":"2025-01-06T07:42:09.090Z","battery":0.1},'
                    '{"sensor_id":"S-12","temperature":"NaN","status":" alert",'
                    '"ts":"2025-01-06 10:21:04"}, 5, null, {"ts":1736121948215}]'),
    (2, "b/2.json", '[{"sensor_id": 12, "temperat'),
    (3, "b/3.json", "[]"),
    (4, "b/4.json", '{"sensor_id": 1}'),
    (5, "b/5.json", "junk"),
]


def test_payload_explode_matches_python(spark):
    df = spark.createDataFrame(ODD_PAYLOADS, "batch_id long, path string, payload string")
    got = sorted(tuple(r) for r in explode_json_payloads(df).collect())
    want = []
    for bid, _, payload in ODD_PAYLOADS:
        arr = plain_payload(payload)
        for pos, obj in enumerate(arr or []):
            want.append((bid, pos, *plain_reading(obj)))
    assert got == sorted(want)
    assert sorted(r["batch_id"] for r in unparseable_payloads(df).collect()) == [2, 4, 5]


def test_history_payloads_match_python(spark, sf_test):
    batches = spark.read.parquet(f"{sf_test}/sensor_batches.parquet").collect()
    want = []
    for b in batches:
        for pos, obj in enumerate(plain_payload(b["payload"]) or []):
            want.append((b["batch_id"], pos, *plain_reading(obj)))
    got = S.history_readings(spark, sf_test).collect()
    assert sorted(tuple(r) for r in got) == sorted(want)


def test_messages_match_python(spark, sf_small):
    records = spark.read.parquet(f"{sf_small}/sensor_messages.parquet")
    want = []
    for r in records.collect():
        text = bytes(r["value"]).decode("utf-8", errors="replace")
        try:
            obj = json.loads(text) if text.lstrip().startswith("{") else None
        except ValueError:
            obj = None
        want.append((r["offset"], *plain_reading(obj)))
    got = decode_messages(records).drop("kafka_ts").collect()
    assert sorted(tuple(r) for r in got) == sorted(want)


def test_encoded_records_parse_back(spark, sf_small):
    enc = S.sensor_records_encode(spark, sf_small)
    parsed = enc.select("batch_id", "pos", F.from_json("json", READING_SCHEMA).alias("r"))
    back = parsed.select("batch_id", "pos", *[F.col("r")[f].alias(f) for f in READING_FIELDS])
    orig = S.history_readings(spark, sf_small)
    assert back.exceptAll(orig).count() == 0 and orig.exceptAll(back).count() == 0
    assert enc.filter(F.col("json").contains(":null")).count() == 0


def test_profiles_match_python(spark, sf_test):
    rows = S.history_readings(spark, sf_test).collect()
    prof = S.sensor_history_profile(spark, sf_test).first()
    assert prof["total"] == len(rows)
    assert prof["alertCount"] == sum(1 for r in rows if r["status"] == "ALERT")
    desc = {r["feature"]: r for r in S.sensor_history_describe(spark, sf_test).collect()}
    temps = [r["temperature"] for r in rows if r["temperature"] is not None]
    assert desc["temperature"]["count"] == len(temps)
    assert math.isclose(desc["temperature"]["mean"], sum(temps) / len(temps), rel_tol=1e-9)
    assert desc["temperature"]["max"] == max(temps)
    labels = {r["status"]: r["label"] for r in S.status_label_index(spark, sf_test).collect()}
    assert labels["NORMAL"] == 0.0


def test_exact_auc_matches_pairwise(spark, sf_small):
    scored = (M._scored(spark, sf_small).withColumn("label", M.status_label())
              .filter(F.col("label").isNotNull() & F.col("score").isNotNull()))
    row = M.score_metrics(scored).first()
    pts = [(r["score"], r["label"], r["prediction"]) for r in scored.collect()]
    pos = [s for s, y, _ in pts if y == 1.0]
    neg = [s for s, y, _ in pts if y == 0.0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    assert math.isclose(row["auc"], wins / (len(pos) * len(neg)), rel_tol=1e-12)
    assert math.isclose(row["accuracy"], sum(p == y for _, y, p in pts) / len(pts), rel_tol=1e-12)


def test_validation_reasons(spark, sf_small):
    reasons = {r["reason"] for r in M.message_validation(spark, sf_small).collect()}
    assert None in reasons and "unparseable" in reasons


def test_latency_whole_seconds(spark, sf_small):
    lat = M.message_latency(spark, sf_small).collect()
    for r in lat:
        assert r["latency_precise_ms"] == r["offset"] % 5000
        assert r["latency_ms"] % 1000 == 0
