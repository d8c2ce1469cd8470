"""Connected components and per-key sequences over several partitions."""

import pytest
from pyspark.sql import functions as F

from viewfunnel.functions.json_parts import json_parts
from viewfunnel.operators.components import connected_components


def test_a_long_falling_chain_is_one_component(spark):
    chain = spark.range(1000, 0, -1).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    apart = spark.createDataFrame([(5000, 5001), (6000, 6000)], "a long, b long")
    found = connected_components(chain.union(apart)).groupBy("label").count().collect()
    assert {r.label: r["count"] for r in found} == {0: 1001, 5000: 2, 6000: 1}


def test_text_after_a_stray_bracket_is_refused(spark):
    # Made-up texts: only the first is one strict JSON value.
    texts = ['{"parts": 6}', '{"parts": 6}] junk', '{"parts": 6}} junk', '{"parts": 6},"closed":1} x', "[1]] x"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r.n for r in rows.select(json_parts(F.col("t")).alias("n")).collect()] == [6, 0, 0, 0, 0]
