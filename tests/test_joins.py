from __future__ import annotations

import pytest

from larkspur.operators import joins
from larkspur.operators.joins import skew_safe_join


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_equals_plain_join(spark, how):
    # A hot key "h" with most fact rows, repeated fact rows, a null key and a
    # key missing from the dimension.
    fact_rows = [("h", i % 7) for i in range(300)] + [("a", 1), ("a", 1), ("b", 2), (None, 3),
                                                      ("zz", 4)]
    fact = spark.createDataFrame(fact_rows, "k string, v int")
    dim = spark.createDataFrame([("h", "hot"), ("a", "A"), ("b", "B"), (None, "null")],
                                "k string, name string")
    salted = skew_safe_join(fact, dim, "k", how=how, broadcast_bytes=0, hot_rows=50,
                            salt_buckets=8)
    plain = fact.join(dim, "k", how)
    assert sorted(salted.columns) == sorted(plain.columns)
    salted = salted.select(*plain.columns)
    assert salted.exceptAll(plain).count() == 0 and plain.exceptAll(salted).count() == 0


def test_small_dimension_is_broadcast(spark):
    fact = spark.range(100).selectExpr("cast(id % 3 as string) as k", "id")
    dim = spark.createDataFrame([("0", "x"), ("1", "y")], "k string, name string")
    plan = skew_safe_join(fact, dim, "k")._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


@pytest.mark.parametrize("dim_bytes", [0, joins.DEFAULT_BROADCAST_BYTES + 1])
def test_stream_join_equals_a_plain_join(spark, tmp_path, dim_bytes):
    # Key 1 is hot, key 3 has two matches, key 4 has none.
    rows = [(1, i) for i in range(200)] + [(2, 1), (3, 1), (3, 1), (4, 1), (None, 1)]
    fact = spark.createDataFrame(rows, "k int, v int")
    dim = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (3, "d"), (None, "e")], "k int, name string")
    fact.write.parquet(str(tmp_path / "fact"))
    stream = spark.readStream.schema(fact.schema).parquet(str(tmp_path / "fact"))
    joined = joins.stream_join(stream, dim, "k", dim_bytes=dim_bytes)
    query = joined.writeStream.format("parquet").trigger(availableNow=True).option(
        "checkpointLocation", str(tmp_path / "checkpoint")).start(str(tmp_path / "out"))
    query.awaitTermination()
    got, wanted = spark.read.parquet(str(tmp_path / "out")), fact.join(dim, "k")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, wanted.collect()))
