"""Structured Streaming jobs over arriving score requests.

Each job reads the request log as a file stream, validates every row as
the batch job does, and writes through ``foreachBatch``. Every micro-batch
writes into its own ``batch=<id>`` folder with overwrite, so a batch that
is replayed after a failure replaces its earlier attempt: together with
the checkpointed source offsets, restarts neither lose nor repeat rows.
Nothing is dropped for lateness and nothing is de-duplicated, so no state
or watermark is needed; the final output equals the batch computation
whatever the batch cuts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline.plans import fixed_model as FM
from riskline.plans import requests as RQ
from riskline.session import job_dir, table_path

BatchWriter = Callable[[DataFrame, int], None]

# Files of the request log taken per micro-batch by the jobs below, so that a
# backlog is processed in bounded batches.
FILES_PER_BATCH = 100


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def request_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The request log at ``path`` (a folder of Parquet files, or one file) as a stream."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_directory(spark, path):
        return reader.parquet(path)
    folder, name = path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(folder)


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root}/batch={batch_id}"


def write_batch_output(df: DataFrame, root: str, batch_id: int) -> None:
    """Replace this micro-batch's output folder (idempotent on replay)."""
    df.write.mode("overwrite").parquet(batch_folder(root, batch_id))


def read_stream_output(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame:
    """All micro-batch folders of a stream sink, as one table."""
    try:
        return spark.read.parquet(root).drop("batch")
    except Exception:
        if schema is None:
            raise
        return spark.createDataFrame([], schema)


def run_stream(
    stream: DataFrame, write: BatchWriter, checkpoint: str, available_now: bool = True, timeout_seconds: float | None = None
):
    """Start a checkpointed foreachBatch query; with available_now, wait for it."""
    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    query = writer.start()
    if available_now:
        query.awaitTermination(timeout_seconds)
    return query


def validation_writer(out_root: str) -> BatchWriter:
    """Write validated rows and quarantine invalid rows of each micro-batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        validated = RQ.validate(batch).persist()
        write_batch_output(validated.select(*RQ.VALIDATED_COLUMNS), f"{out_root}/validated", batch_id)
        write_batch_output(RQ.rejected_rows(validated), f"{out_root}/quarantine", batch_id)
        validated.unpersist()

    return write


def start_validation_stream(
    spark: SparkSession, source: str, out_root: str, checkpoint: str, max_files_per_trigger: int | None = None, available_now: bool = True
):
    stream = request_stream(spark, source, max_files_per_trigger)
    return run_stream(stream, validation_writer(out_root), checkpoint, available_now)


def validate_request_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate the request log as a stream; return the validated table."""
    out_root = job_dir(spark, tables_dir, "streams", "validation")
    checkpoint = job_dir(spark, tables_dir, "streams", "validation_checkpoint")
    start_validation_stream(spark, table_path(tables_dir, "score_requests"), out_root, checkpoint, FILES_PER_BATCH)
    return read_stream_output(spark, f"{out_root}/validated").select(*RQ.VALIDATED_COLUMNS)


def quarantine_table(spark: SparkSession, out_root: str) -> DataFrame:
    return read_stream_output(spark, f"{out_root}/quarantine")


def scoring_writer(out_root: str, score: Callable[[DataFrame], DataFrame]) -> BatchWriter:
    """Validate, score the valid rows and quarantine the invalid ones."""

    def write(batch: DataFrame, batch_id: int) -> None:
        validated = RQ.validate(batch).persist()
        write_batch_output(score(validated.filter(F.col("valid"))), f"{out_root}/responses", batch_id)
        write_batch_output(RQ.rejected_rows(validated), f"{out_root}/quarantine", batch_id)
        validated.unpersist()

    return write


def start_scoring_stream(
    spark: SparkSession,
    source: str,
    out_root: str,
    checkpoint: str,
    score: Callable[[DataFrame], DataFrame],
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    stream = request_stream(spark, source, max_files_per_trigger)
    return run_stream(stream, scoring_writer(out_root, score), checkpoint, available_now)


def fixed_tree_request_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score arriving requests with the fixed two-tree model, as a stream."""
    out_root = job_dir(spark, tables_dir, "streams", "fixed_tree")
    checkpoint = job_dir(spark, tables_dir, "streams", "fixed_tree_checkpoint")
    start_scoring_stream(spark, table_path(tables_dir, "score_requests"), out_root, checkpoint, FM.score_requests, FILES_PER_BATCH)
    return read_stream_output(spark, f"{out_root}/responses").select(*FM.REQUEST_RESPONSE_COLUMNS)


def score_request_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Serve scoring as a stream with the latest saved run, loaded once.

    Refuses to start without a finished run in the experiment.
    """
    from riskline.plans import serving as SV
    from riskline.plans import training as TR

    bundle = SV.require_bundle(TR.latest_bundle(spark, tables_dir, train_if_missing=False))
    out_root = job_dir(spark, tables_dir, "streams", f"scoring_{bundle.run_id}")
    checkpoint = job_dir(spark, tables_dir, "streams", f"scoring_{bundle.run_id}_checkpoint")
    start_scoring_stream(
        spark,
        table_path(tables_dir, "score_requests"),
        out_root,
        checkpoint,
        lambda valid: SV.request_responses(valid, bundle),
        FILES_PER_BATCH,
    )
    return read_stream_output(spark, f"{out_root}/responses").select(*SV.REQUEST_RESPONSE_COLUMNS)


def score_stream_with_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score arriving requests joined to the stored history feature table.

    The history table is written once before the stream starts and stays
    static while it runs; each micro-batch looks up only the applicants it
    names. Refuses to start without a finished run in the experiment.
    """
    from riskline.plans import features as FE
    from riskline.plans import serving as SV
    from riskline.plans import training as TR

    bundle = SV.require_bundle(TR.latest_bundle(spark, tables_dir, train_if_missing=False))
    history = FE.history_feature_table(spark, tables_dir)
    out_root = job_dir(spark, tables_dir, "streams", f"history_scoring_{bundle.run_id}")
    checkpoint = job_dir(spark, tables_dir, "streams", f"history_scoring_{bundle.run_id}_checkpoint")
    start_scoring_stream(
        spark,
        table_path(tables_dir, "score_requests"),
        out_root,
        checkpoint,
        lambda valid: SV.request_responses_with_history(valid, history, bundle),
        FILES_PER_BATCH,
    )
    return read_stream_output(spark, f"{out_root}/responses").select(*SV.REQUEST_RESPONSE_COLUMNS, "history_found")
