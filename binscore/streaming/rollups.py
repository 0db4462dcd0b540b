"""Streaming roll-ups kept current as history rows arrive.

A stateful streaming aggregation keeps one running buffer per key in the
checkpointed state store. Each micro-batch emits the keys it changed (update
mode), which ``foreachBatch`` adds to the change log at
``<out>/changes/after=<snapshot's batch>/batch_id=<id>``. Every so many batches the
log is merged into a new snapshot below ``<out>/snapshots``, and a new log begins. The
current table is, per key, the latest of the snapshot's row and those logged since, so
reading it costs the same however long the stream has run.

A batch replayed after a failure logs the same values again, which changes nothing.
Nothing is replaced or removed: older logs and snapshots are for the table's owner to clear.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from binscore import schema as S
from binscore.operators import history as H
from binscore.sources.tables import load_raw, table_path
from binscore.sources.versions import Version, add_version, latest_version

#: Batches after which the change log is merged into a new snapshot.
COMPACT_EVERY = 100


def file_stream(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files at ``path`` (a file or a folder of files),
    reading ``columns`` by name with the types the files declare. NaN becomes NULL, as
    in batch reads."""
    batch = spark.read.parquet(path)
    schema = batch.select(*columns).schema
    kept = [F.nanvl(f.name, F.lit(None).cast(f.dataType)).alias(f.name) if f.dataType.typeName() in ("double", "float") else F.col(f.name) for f in schema]
    reader: DataStreamReader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = batch.inputFiles()
    name = path.rstrip("/").rsplit("/", 1)[-1]
    if len(files) == 1 and files[0].rstrip("/").endswith("/" + name):
        # A table stored as one file: stream its folder, keeping only that file.
        folder = path.rstrip("/").rsplit("/", 1)[0] or "/"
        return reader.option("pathGlobFilter", name).parquet(folder).select(*kept)
    return reader.parquet(path).select(*kept)


def run_keyed_rollup(
    aggregated: DataFrame,
    out_dir: str,
    checkpoint: str,
    key: str,
    available_now: bool = True,
    compact_every: int = COMPACT_EVERY,
):
    """Run a streaming aggregation by ``key`` into the keyed table at ``out_dir``.

    With ``available_now`` the query processes everything present and stops;
    otherwise it keeps running and the handle is returned. Started again with the same
    folders, it goes on after the last finished batch.
    """
    snapshot = latest_version(aggregated.sparkSession, f"{out_dir}/snapshots")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        nonlocal snapshot
        batch.write.mode("append").parquet(f"{_log(out_dir, snapshot)}/batch_id={batch_id}")
        if batch_id - _last_batch(snapshot) >= compact_every:
            merged = _merged(batch.sparkSession, out_dir, snapshot, key)
            snapshot = add_version(merged, f"{out_dir}/snapshots", str(batch_id))

    writer = (
        aggregated.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _last_batch(snapshot: Version | None) -> int:
    """The last batch that ``snapshot`` covers."""
    return int(snapshot.state) if snapshot else -1


def _log(out_dir: str, snapshot: Version | None) -> str:
    """Where changes since ``snapshot`` are logged."""
    return f"{out_dir}/changes/after={_last_batch(snapshot)}"


def _merged(spark: SparkSession, out_dir: str, snapshot: Version | None, key: str) -> DataFrame:
    """Per key the latest row of ``snapshot`` and the changes logged since."""
    changes = load_raw(spark, _log(out_dir, snapshot), "parquet")
    stored = spark.read.parquet(snapshot.folder) if snapshot else None
    if changes is None:
        if stored is None:
            raise FileNotFoundError(f"no batch has been written to {out_dir}")
        return stored
    if stored is not None:
        changes = changes.unionByName(stored.withColumn("batch_id", F.lit(_last_batch(snapshot))))
    columns = [c for c in changes.columns if c not in (key, "batch_id")]
    latest = changes.groupBy(key).agg(F.max_by(F.struct(*columns), "batch_id").alias("r"))
    return latest.select(key, "r.*")


def current_table(spark: SparkSession, out_dir: str, key: str, columns: Sequence[str]) -> DataFrame:
    """The table that :func:`run_keyed_rollup` keeps at ``out_dir``, as of its last batch."""
    return _merged(spark, out_dir, latest_version(spark, f"{out_dir}/snapshots"), key).select(key, *columns)


def bureau_balance_aggregates() -> list[Column]:
    return [
        F.count("STATUS").alias("BB_MONTHS_COUNT"),
        F.max(F.coalesce(F.col("STATUS").isin(*H.ARREARS_STATUSES), F.lit(False)).cast("int")).alias(
            "BB_EVER_DELINQUENT"
        ),
    ]


def bureau_balance_rollup_stream(
    spark: SparkSession, source: str, out_dir: str, checkpoint: str, max_files_per_trigger: int | None = None, compact_every: int = COMPACT_EVERY
) -> DataFrame:
    """Per-credit status roll-up of a bureau balance stream; returns the current table."""
    rows = file_stream(spark, source, ["SK_ID_BUREAU", "STATUS"], max_files_per_trigger)
    agg = rows.groupBy("SK_ID_BUREAU").agg(*bureau_balance_aggregates())
    run_keyed_rollup(agg, out_dir, checkpoint, "SK_ID_BUREAU", compact_every=compact_every)
    return current_table(spark, out_dir, "SK_ID_BUREAU", ["BB_MONTHS_COUNT", "BB_EVER_DELINQUENT"])


INSTALMENT_COLUMNS = [
    "SK_ID_CURR",
    "DAYS_INSTALMENT",
    "DAYS_ENTRY_PAYMENT",
    "AMT_INSTALMENT",
    "AMT_PAYMENT",
]


def installment_rollup_stream(
    spark: SparkSession, source: str, out_dir: str, checkpoint: str, max_files_per_trigger: int | None = None, compact_every: int = COMPACT_EVERY
) -> DataFrame:
    """Per-applicant instalment roll-up of a payment stream; returns the current table.

    The state holds count, sums and maxima per applicant; partial aggregation
    before the state shuffle keeps a hot applicant to one buffer per task.
    """
    rows = file_stream(spark, source, INSTALMENT_COLUMNS, max_files_per_trigger)
    agg = H.instalment_prepared(rows).groupBy(S.KEY).agg(*H.instalment_aggregates())
    run_keyed_rollup(agg, out_dir, checkpoint, S.KEY, compact_every=compact_every)
    return current_table(spark, out_dir, S.KEY, S.INSTALMENT_FEATURES)


def table_source(data_dir: str, name: str) -> str:
    return table_path(data_dir, name)
