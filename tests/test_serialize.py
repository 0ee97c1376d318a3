import json
import math
import random

from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitepulse.functions import serialize


def test_double_text_matches_shortest_repr(spark):
    rnd = random.Random(7)
    vals = [0.0, -0.0, 1.0, -1.0, 199.0, 200.5, 1e-4, 9.99e-5, 1e-3, 1e7, 1.5e16, 1e16, 123456789.125,
            0.1 + 0.2, 1e-05, 2.5e-7, 9999999.0, 1e22]
    for _ in range(3000):
        vals.append(rnd.random() * 10 ** rnd.uniform(-6, 15) * rnd.choice([1, -1]))
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = df.select("x", serialize.double_text(F.col("x")).alias("t")).collect()
    for r in got:
        assert r.t == repr(r.x), (r.x, r.t)


def test_double_text_keeps_all_digits_of_an_exponent(spark):
    vals = [1e100, -2.5e-200, 1.5e99, 9999999.999999998, 1e15, 9999999999999998.0, 9.999999999999999e-4]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    assert [r.t for r in df.select(serialize.double_text(F.col("x")).alias("t")).collect()] == [repr(v) for v in vals]


def test_json_string_matches_python_json(spark):
    # Made-up strings exercising quotes, controls, non-ASCII and astral characters.
    samples = ['plain', 'quote " and \\ slash', 'tab\tnew\nline\r', 'straße', 'café', '日本語',
               'emoji 😀', '\x01\x1f\x7f', '', 'a/b']
    df = spark.createDataFrame([(s,) for s in samples], "s string")
    got = df.select("s", serialize.json_string(F.col("s")).alias("j")).collect()
    for r in got:
        assert r.j == json.dumps(r.s), (r.s, r.j)


def test_row_hash_matches_sorted_json(spark):
    schema = T.StructType([
        T.StructField("website_name", T.StringType()),
        T.StructField("check_date", T.DateType()),
        T.StructField("total_checks", T.LongType()),
        T.StructField("avg_response_time_ms", T.DoubleType()),
        T.StructField("flag", T.BooleanType()),
    ])
    import datetime as dt
    rows = [("straße", dt.date(2026, 3, 1), 12, 349.875, True), ("x", None, None, None, None)]
    df = spark.createDataFrame(rows, schema)
    got = df.select(serialize.row_json(schema).alias("j"), serialize.row_hash(schema).alias("h")).collect()
    import hashlib
    for (name, day, n, avg, flag), r in zip(rows, got):
        obj = {"website_name": name, "check_date": day.isoformat() if day else None,
               "total_checks": n, "avg_response_time_ms": avg, "flag": flag}
        expect = json.dumps(obj, sort_keys=True)
        assert r.j == expect
        assert r.h == hashlib.sha1(expect.encode()).hexdigest()
    assert not math.isnan(0.0)
