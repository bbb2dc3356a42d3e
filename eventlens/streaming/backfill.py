"""Backfill a streaming job from historical data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from eventlens.sources.batches import StagedBatches, assign_batch_number
from eventlens.sources.files import HadoopFolder
from eventlens.streaming.job import StreamJob, read_inbox_stream


class InputChanged(RuntimeError):
    """Raised when the input differs from the data already staged in the job's directory."""


def backfill(
    job: StreamJob, *sources: tuple[DataFrame, str], deliveries: int = 3
) -> DataFrame:
    """Replay tables through a streaming job in arrival order, and return its result.

    ``sources`` has one (DataFrame, arrival-time column) pair per input stream, each split into
    ``deliveries`` batches. The job runs once per batch and resumes from its checkpoint, as it
    would on a schedule. Rerunning with the same job directory resumes an interrupted backfill
    without reprocessing data. Raises :class:`InputChanged` if the tables have changed since
    they were staged, because their new rows would be ignored.
    """
    spark = job.spark
    path_pairs, streams = [], []
    for index, (df, arrival_col) in enumerate(sources):
        staging = StagedBatches(df, f"{job.folder}/staging-{index}")
        is_resumed = bool(staging.versions())
        if not is_resumed:
            staging.replace(
                df.withColumn("batch", assign_batch_number(df, arrival_col, deliveries))
            )
        inbox = HadoopFolder(spark, f"{job.folder}/inbox-{index}")
        inbox.create()
        path_pairs.append(
            (f"{staging.path}/{staging.versions()[0].folder}", inbox.path)
        )
        if is_resumed:
            _validate_input_unchanged(df, *path_pairs[-1])
        streams.append(read_inbox_stream(spark, inbox.path, df.schema))

    for batch_number in range(deliveries):
        for staging_path, inbox_path in path_pairs:
            batch_dir = HadoopFolder(spark, f"{staging_path}/batch={batch_number}")
            if batch_dir.exists():
                batch_dir.move_to(f"{inbox_path}/delivery-{batch_number}")
        job.start(*streams).awaitTermination()
    return job.result()


def _validate_input_unchanged(
    df: DataFrame, staging_path: str, inbox_path: str
) -> None:
    spark = df.sparkSession
    delivered_paths = [
        f"{inbox_path}/{n}"
        for n in HadoopFolder(spark, inbox_path).names()
        if n.startswith("delivery-")
    ]
    reader = spark.read.schema(df.schema).option("recursiveFileLookup", "true")
    checksum = F.sum(xxhash64(*df.columns).cast("decimal(38,0)"))
    if (
        df.agg(checksum).first()
        != reader.parquet(staging_path, *delivered_paths).agg(checksum).first()
    ):
        raise InputChanged(
            f"the input differs from what was backfilled; add new rows to {inbox_path}"
        )
