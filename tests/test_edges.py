"""Edges of encoding, coercion and written tables."""

import pytest
from pyspark.sql import functions as F

from offerlens.functions.scalar import coerce_numeric, date_to_epoch, parse_payload
from offerlens.operators.encode import multi_hot, one_hot
from offerlens.operators.joins import attach_demographics, skew_safe_join
from offerlens.plans.offers import approx_distinct_customers_per_offer_from


def test_every_category_gets_a_flag(spark):
    literal = "[" + ", ".join(f"'c{k}'" for k in range(1200)) + "]"
    assert len(multi_hot(spark.createDataFrame([(literal,)], "x string"), "x").columns) == 1200


def test_values_that_differ_in_signs_get_flags_of_their_own(spark):
    rows = one_hot(spark.createDataFrame([("a-b",), ("a b",)], "x string"), "x", keep_source=True).collect()
    assert {r.x: (r.x_a_b, r.x_a_b_2) for r in rows} == {"a b": (1.0, 0.0), "a-b": (0.0, 1.0)}


def test_only_decimal_text_is_a_number(spark):
    texts = ["47d", "47f", "0x1p3", "NaN", "Infinity", "1e999", "", " 47 ", "\t47\r\n", "\u00a047\u2003", "4 7", "47.0", "-.5e1"]
    df = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "k int, x string")
    assert [r.v for r in df.select("k", coerce_numeric("x").alias("v")).orderBy("k").collect()] == [None] * 7 + [47.0, 47.0, 47.0, None, 47.0, -5.0]


def test_an_impossible_date_fails(spark):
    df = spark.createDataFrame([(20170231,)], "d int")
    with pytest.raises(Exception, match="not a date"):
        df.select(date_to_epoch(F.col("d"))).collect()


def test_payloads_are_read_as_literals(spark):
    # made-up payloads, good and bad
    good = [("{'amount': 1, 'flag': True}", 1.0), ("{'amount': None}", None), ('{"note": "say None, \'True\'", "amount": 2.5}', 2.5),
            ("{'note': 'it\\'s None', 'a': None, 'b': False, 'amount': 3}", 3.0), ("{}", None)]
    bad = ["", "{'amount': 1} junk", "not a dict", "{'amount': "]
    df = spark.createDataFrame([(k, v) for k, v in enumerate([g for g, _ in good] + bad)], "k int, v string")
    strict = df.where(F.col("k") < len(good)).select("k", parse_payload("v").alias("p")).orderBy("k")
    assert [r.p.amount for r in strict.collect()] == [want for _, want in good]
    lenient = df.select("k", parse_payload("v", strict=False).alias("p")).orderBy("k").collect()
    assert [r.p is not None and r.p["_malformed"] is None for r in lenient] == [True] * len(good) + [False] * len(bad)
    for text in bad:
        with pytest.raises(Exception):
            spark.createDataFrame([(text,)], "v string").select(parse_payload("v")).collect()


def test_payloads_with_nulls_count_towards_reach(spark):
    df = spark.createDataFrame([("a", "offer received", "{'offer id': 'o', 'reward': None}"), ("b", "offer received", "{'offer id': 'o'}")],
                               "person string, event string, value string")
    assert [tuple(r) for r in approx_distinct_customers_per_offer_from(df).collect()] == [("o", 2)]


@pytest.mark.parametrize("how,people", [("left", ["a", "a", "b"]), ("inner", ["a", "a"])])
def test_demographics_of_every_record(spark, how, people):
    rollup = spark.createDataFrame([("a", 1), ("b", 2)], "person string, n int")
    profiles = spark.createDataFrame([("a", 30), ("a", 40), ("c", 50)], "id string, age int")
    got = attach_demographics(rollup, profiles, how=how)
    assert got.columns == ["person", "n", "age"] and sorted(r.person for r in got.collect()) == people


def test_a_salted_join_refuses_to_invent_rows(spark):
    rows = spark.range(3)
    for how in ("full", "right"):
        with pytest.raises(ValueError):
            skew_safe_join(rows, rows.withColumnRenamed("id", "k"), "id", "k", how)
