"""Run streaming jobs over directories of files, or replay existing extracts through them."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ringworthy.runtime.files import Folder
from ringworthy.runtime.session import clone_for_streaming, get_shuffle_partitions
from ringworthy.sources import extracts
from ringworthy.sources.schemas import Extract
from ringworthy.streaming.job import StreamJob

DEFAULT_NUM_BATCHES = 3

_MAX_FILES_PER_BATCH = 1000
# By default, Spark skips files with a timestamp more than a week older than the newest file's.
_UNLIMITED_FILE_AGE = "36500d"
_PARQUET_BYTES_PER_PARTITION = 2 * 2**20


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType, **options: str
) -> DataFrame:
    """Read Parquet files recursively from ``path`` as a stream.

    ``options`` are passed to Spark's file source, for example ``maxBytesPerTrigger``.
    """
    reader = (
        spark.readStream.schema(schema)
        .option("maxFileAge", _UNLIMITED_FILE_AGE)
        .options(**options)
    )
    return reader.parquet(path, recursiveFileLookup=True)


def replay(
    job: StreamJob, *tables: DataFrame, num_batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Replay static tables as streams through a new job and return its output table.

    This runs the job on historical data under worst-case conditions. Rows are assigned to batches
    round-robin, so they arrive out of order and duplicates are spread across batches. Before the
    last batch, the job is stopped and restarted from its checkpoint.
    """
    spark = job.warehouse.spark
    folder = job.warehouse.folder
    path = job.warehouse.path
    if folder.exists("checkpoint"):
        raise FileExistsError(
            f"{folder.root} has taken rows before; they would count twice"
        )
    for source_id, table in enumerate(tables):
        batched = table.withColumn(
            "delivery", F.monotonically_increasing_id() % num_batches
        )
        batched.write.partitionBy("delivery").parquet(path(f"waiting/{source_id}"))
        folder.create(f"inbox/{source_id}")

    # Adaptive query execution cannot coalesce streaming state partitions, so size them up front.
    num_partitions = 1 + folder.size("waiting") // _PARQUET_BYTES_PER_PARTITION
    stream_session = clone_for_streaming(
        spark, min(num_partitions, get_shuffle_partitions(spark))
    )
    streams = [
        read_parquet_stream(stream_session, path(f"inbox/{source_id}"), table.schema)
        for source_id, table in enumerate(tables)
    ]

    def publish_batch(batch_id: int) -> None:
        for source_id in range(len(tables)):
            staging_path = f"waiting/{source_id}/delivery={batch_id}"
            if folder.exists(staging_path):
                folder.move(staging_path, f"inbox/{source_id}/{batch_id}")

    for batch_ids in (range(num_batches - 1), [num_batches - 1]):
        query = job.start(*streams)
        try:
            for batch_id in batch_ids:
                publish_batch(batch_id)
                query.processAllAvailable()
        finally:
            query.stop()
    return job.table.read()


def run_incremental(
    job: StreamJob, data_dir: str, sources: Mapping[Extract, Sequence[str]]
) -> DataFrame:
    """Stream the selected columns of each extract through a job and return its output table.

    Directory extracts are read in place, a limited number of files per trigger. Later calls resume
    from the checkpoint, after a stop or when new files arrive. If every extract is a single file,
    which cannot be split into batches and never grows, this falls back to ``replay``.
    """
    spark = job.warehouse.spark
    folder = job.warehouse.folder
    tables = [
        extracts.read(spark, data_dir, extract).select(*sources[extract])
        for extract in sources
    ]
    locations = [
        Folder(spark, extracts.get_extract_path(data_dir, extract))
        for extract in sources
    ]
    if folder.exists("inbox") or not any(
        location.is_folder() for location in locations
    ):
        return replay(job, *tables)

    stream_session = clone_for_streaming(spark)
    streams = []
    for location, extract, table in zip(locations, sources, tables):
        files_per_batch = math.ceil(len(table.inputFiles()) / DEFAULT_NUM_BATCHES)
        reader = stream_session.readStream.schema(extract.schema)
        reader = reader.option(
            "maxFilesPerTrigger", min(max(files_per_batch, 1), _MAX_FILES_PER_BATCH)
        )
        # The streaming file source needs a directory or a glob, so match a single file with a glob.
        path = (
            location.root
            if location.is_folder()
            else f"{location.root[:-1]}[{location.root[-1]}]"
        )
        streams.append(
            reader.option("maxFileAge", _UNLIMITED_FILE_AGE)
            .parquet(path)
            .select(table.columns)
        )
    job.start(*streams, availableNow=True).awaitTermination()
    return job.table.read()
