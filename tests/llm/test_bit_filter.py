"""The filter before joins: no value of the set is ever stopped, most others are."""

from pyspark.sql import functions as F

from binscore.llm import bitfilter


def test_filter(spark, monkeypatch):
    inside = spark.range(0, 40_000, 7).select(F.xxhash64("id").alias("h")).unionByName(spark.sql("SELECT CAST(NULL AS LONG) AS h"))
    for most in (bitfilter.MOST_BITS, 1 << 15):
        monkeypatch.setattr(bitfilter, "MOST_BITS", most)
        held = bitfilter.BitFilter(inside, F.col("h"))
        rows = spark.range(40_000).select("id", F.xxhash64("id").alias("h"))
        got = {r.id for r in rows.where(held.may_hold(F.col("h"))).collect()}
        assert got >= set(range(0, 40_000, 7))
        assert len(got) < 40_000 * (0.3 if most > 1 << 15 else 0.5)
        lists = rows.groupBy((F.col("id") / 10).cast("int").alias("k")).agg(F.collect_list("h").alias("hs"))
        assert lists.select(F.explode(held.among("hs"))).count() == len(got)
    assert rows.where(bitfilter.BitFilter(inside.limit(0), F.col("h")).may_hold(F.col("h"))).count() == 0
    assert not spark.sql("SELECT CAST(NULL AS LONG) AS h").where(held.may_hold(F.col("h"))).count()
