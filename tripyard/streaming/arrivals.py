"""Streaming file sources for incoming Parquet and CSV data."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tripyard.functions.casts import to_ddl
from tripyard.operators.conform import retype, widest_schema
from tripyard.operators.spread import repartition_gzip_files
from tripyard.services import Schema, Service
from tripyard.sources.csv_files import DIALECT, text_schema, with_origin
from tripyard.sources.parquet_files import group_by_schema
from tripyard.sources.storage import Storage

FILES_PER_BATCH = 10_000
"""Maximum files per micro-batch. Limits the work lost if the stream stops while processing a backlog."""


def watch_parquet(
    spark: SparkSession,
    pattern: str,
    schema: Schema | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream trips from the Parquet files at a path or glob pattern, adding a ``dataset`` column.

    ``schema`` defaults to the widest schema across the existing files. If a later file changes a column's type,
    the stream fails before committing that batch and resumes from it on restart.
    """
    storage = Storage(spark, pattern)
    existing_paths = [
        path for path in storage.glob(pattern) if not storage.is_empty_folder(path)
    ]
    file_schemas = [group.columns for group in group_by_schema(spark, existing_paths)]
    if not (schema := schema or widest_schema(file_schemas)):
        raise FileNotFoundError(f"{pattern} has no file yet to take the schema from")
    if storage.is_file(pattern):
        # The file source requires a directory or glob, so build a glob that matches only this file.
        folder, _, name = pattern.rpartition("/")
        pattern = f"{folder or '.'}/{{{name}}}"
    reader = _create_stream_reader(spark, files_per_batch)
    if any(
        columns.get(name.lower(), dtype) != dtype
        for columns in file_schemas
        for name, dtype in schema.items()
    ):
        return _stream_with_arrow(reader, pattern, schema)
    return with_origin(reader.schema(to_ddl(schema)).parquet(pattern)).drop("file_name")


def watch_csv(
    spark: SparkSession,
    landing: str,
    service: Service,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream typed trips from the service's plain and gzipped CSV files in ``landing``, adding a ``dataset`` column."""
    reader = _create_stream_reader(spark, files_per_batch).options(
        header=True, **DIALECT
    )
    raw_df = reader.csv(
        f"{landing}/{service.name}_tripdata_*.{{csv,csv.gz}}",
        text_schema(service.csv_schema),
    )
    return retype(
        repartition_gzip_files(with_origin(raw_df).drop("file_name")),
        service.csv_schema,
    )


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int
) -> DataStreamReader:
    """Create a stream reader with a per-batch file limit and effectively no file age limit.

    By default Spark silently skips files over a week older than the newest, which can happen with a copied archive.
    """
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def _stream_with_arrow(
    reader: DataStreamReader, pattern: str, schema: Schema
) -> DataFrame:
    """Stream Parquet files with conflicting column types by decoding each with Arrow and casting it to ``schema``.

    The native reader uses a single scan, which allows only one type per column. This fallback is slower and limited
    to files of up to 2 GB. Both use the same file source log, so their checkpoints are compatible.
    """
    spark_schema = StructType.fromDDL(to_ddl({**schema, "dataset": "string"}))
    pa_schema = to_arrow_schema(spark_schema)

    def decode_parquet(
        file_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for content, dataset in (
            file for file_batch in file_batches for file in zip(*file_batch.columns)
        ):
            for batch in pq.ParquetFile(
                pa.BufferReader(content.as_buffer())
            ).iter_batches():
                columns = {"dataset": pa.repeat(dataset, len(batch))}
                columns.update(zip(map(str.lower, batch.schema.names), batch.columns))
                arrays = [
                    columns.get(field.name.lower(), pa.nulls(len(batch))).cast(
                        field.type
                    )
                    for field in pa_schema
                ]
                yield pa.record_batch(arrays, pa_schema)

    source = reader.format("binaryFile").schema(
        "path string, modificationTime timestamp, length long, content binary"
    )
    return (
        with_origin(source.load(pattern))
        .select("content", "dataset")
        .mapInArrow(decode_parquet, spark_schema)
    )
