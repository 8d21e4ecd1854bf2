"""Size-checked broadcast: small sides are broadcast, larger ones stay shuffle joins."""

from pyspark.sql import functions as F

from pipekit.operators.joins import broadcast_if_small


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_small_side_is_broadcast_and_large_side_is_not(spark):
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        facts = spark.range(0, 5000).withColumn("k", F.col("id") % 50)
        dims = spark.range(0, 50).withColumnRenamed("id", "k").withColumn("name", F.concat(F.lit("k"), "k"))
        small = facts.join(broadcast_if_small(dims, max_rows=50), "k")
        large = facts.join(broadcast_if_small(dims, max_rows=49), "k")
        assert "BroadcastHashJoin" in _plan(small)
        assert "BroadcastHashJoin" not in _plan(large)
        assert sorted(small.collect()) == sorted(large.collect())
        assert small.count() == 5000
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
