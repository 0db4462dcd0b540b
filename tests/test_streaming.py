"""Streaming roll-ups and scoring: arbitrary batches, restarts, no double counting."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from binscore import schema as S
from binscore.operators import history as H
from binscore.plans import fixed_scorecard as FX
from binscore.plans.inputs import application_table
from binscore.streaming import rollups as R
from binscore.streaming.scoring import score_stream, scored_table


def _split_into_files(spark, df, folder, parts):
    """Write ``df`` as ``parts`` Parquet files, one file per write, so a file
    stream sees them as separate arrivals."""
    rows = df.withColumn("__p", F.abs(F.xxhash64(*df.columns)) % parts)
    for p in range(parts):
        rows.where(F.col("__p") == p).drop("__p").coalesce(1).write.mode("append").parquet(folder)


def _sorted_rows(df, key):
    return sorted(tuple(r) for r in df.orderBy(key).collect())


def test_instalment_stream_survives_restart(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    src_rows = spark.read.parquet(f"{data_dir}/installments_payments.parquet")
    work = tempfile.mkdtemp(prefix="stream-")
    source = f"{work}/source"
    first, second = src_rows.randomSplit([0.5, 0.5], seed=7)
    _split_into_files(spark, first, source, 3)
    out, ckpt = f"{work}/table", f"{work}/checkpoint"
    R.installment_rollup_stream(spark, source, out, ckpt, max_files_per_trigger=1)
    # More payments arrive; the query restarts from its checkpoint.
    _split_into_files(spark, second, source, 2)
    got = R.installment_rollup_stream(spark, source, out, ckpt, max_files_per_trigger=1)
    want = H.installment_rollup(spark.read.parquet(source))
    cols = ["SK_ID_CURR", *S.INSTALMENT_FEATURES]
    g = {r[0]: r for r in got.select(*cols).collect()}
    w = {r[0]: r for r in want.select(*cols).collect()}
    assert g.keys() == w.keys()
    for k in w:
        for a, b in zip(g[k], w[k]):
            assert (a is None and b is None) or a == pytest.approx(b, rel=1e-9, abs=1e-9)


def test_changes_are_merged_into_snapshots_across_restarts(spark, tmp_path):
    source, out, ckpt = (str(tmp_path / d) for d in ("source", "table", "checkpoint"))
    wanted = {}

    def arrive(credit, status):
        spark.createDataFrame([(credit, status)], "SK_ID_BUREAU long, STATUS string").coalesce(1).write.mode("append").parquet(source)
        months, late = wanted.get(credit, (0, 0))
        wanted[credit] = (months + 1, max(late, int(status == "1")))

    def run():
        got = R.bureau_balance_rollup_stream(spark, source, out, ckpt, 1, compact_every=2)
        assert {r[0]: tuple(r)[1:] for r in got.collect()} == wanted
        return got

    for credit, status in ((1, "0"), (2, "1"), (1, "1")):
        arrive(credit, status)
    run()
    arrive(3, "C")
    run()  # the fourth batch ends in a snapshot, so that no change is left to read
    assert R.latest_version(spark, f"{out}/snapshots").state == "3"
    arrive(2, "0")
    read = run().inputFiles()
    assert not [f for f in read if "/changes/" in f and "/after=3/" not in f]
    # A batch that is logged again after its snapshot, as when a run dies before its commit.
    again = spark.createDataFrame([(2, 2, 1)], "SK_ID_BUREAU long, BB_MONTHS_COUNT long, BB_EVER_DELINQUENT int")
    again.write.mode("append").parquet(f"{out}/changes/after=3/batch_id=4")
    run()


def test_bureau_balance_stream_matches_batch(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    work = tempfile.mkdtemp(prefix="stream-")
    source = f"{work}/source"
    _split_into_files(spark, spark.read.parquet(f"{data_dir}/bureau_balance.parquet"), source, 4)
    got = R.bureau_balance_rollup_stream(spark, source, f"{work}/table", f"{work}/checkpoint", 2)
    want = H.bureau_balance_rollup(spark.read.parquet(source))
    assert _sorted_rows(got, "SK_ID_BUREAU") == _sorted_rows(want, "SK_ID_BUREAU")


def test_score_stream_matches_batch(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    fm = FX.fixed_model(spark, data_dir)
    work = tempfile.mkdtemp(prefix="stream-")
    source = f"{work}/source"
    _split_into_files(spark, spark.read.parquet(f"{data_dir}/application_test.parquet"), source, 3)
    out, ckpt = f"{work}/scores", f"{work}/checkpoint"
    score_stream(spark, source, fm.card, out, ckpt, max_files_per_trigger=1)
    # A second run over the same files must not add rows.
    score_stream(spark, source, fm.card, out, ckpt, max_files_per_trigger=1)
    got = scored_table(spark, out).select("SK_ID_CURR", "score", "raw_score")
    want = FX.scored(application_table(spark, data_dir, "test"), fm, ["SK_ID_CURR"]).select(
        "SK_ID_CURR", "score", "raw_score"
    )
    assert got.count() == want.count()
    assert _sorted_rows(got, "SK_ID_CURR") == _sorted_rows(want, "SK_ID_CURR")
