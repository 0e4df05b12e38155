"""Surrogate numbering and first-record selection against brute-force versions."""

from __future__ import annotations

import random

from orrery.operators.keys import first_per_key, number_rows


def test_number_rows_matches_sorted_order(spark):
    rng = random.Random(3)
    rows = [(f"f{rng.randrange(5)}", i, f"k{i}") for i in rng.sample(range(1, 5000), 600)]
    df = spark.createDataFrame(rows, "load_file string, record_no bigint, key string")
    got = {r["key"]: r["n"] for r in number_rows(df, ["load_file", "record_no"], "n", start=10, block_size=7).collect()}
    expected = {k: 10 + i + 1 for i, (_, _, k) in enumerate(sorted(rows, key=lambda r: (r[0], r[1])))}
    assert got == expected


def test_number_rows_independent_of_partitioning(spark):
    rows = [(f"f{i % 3}", i, f"k{i}") for i in range(1, 400)]
    df = spark.createDataFrame(rows, "load_file string, record_no bigint, key string")
    a = {r["key"]: r["n"] for r in number_rows(df.repartition(1), ["load_file", "record_no"], "n").collect()}
    b = {r["key"]: r["n"] for r in number_rows(df.repartition(13), ["load_file", "record_no"], "n").collect()}
    assert a == b


def test_first_per_key_takes_first_in_file_order(spark):
    rows = [("a", "f2", 1, "late"), ("a", "f1", 9, "early"), ("b", "f1", 2, None), ("b", "f1", 3, "x"),
            (None, "f1", 4, "null key")]
    df = spark.createDataFrame(rows, "id string, load_file string, record_no bigint, v string")
    got = {r["id"]: r["v"] for r in first_per_key(df, ["id"], ["load_file", "record_no"]).collect()}
    assert got == {"a": "early", "b": None, None: "null key"}
