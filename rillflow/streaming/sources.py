"""Stream sources: broker topics and table folders read as streams.

``topic_stream`` reads Kafka when the connector is on the classpath (``fmt="kafka"``) and
otherwise a folder of topic dumps with the same record columns; both resume from the
offsets (or file log) kept in the query's checkpoint.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillflow.sources.topics import MESSAGE_SCHEMA


def file_stream(spark: SparkSession, path: str, schema: T.StructType,
                max_files_per_trigger: int | None = None, glob: str | None = None,
                fmt: str = "parquet", options: Mapping[str, str] | None = None) -> DataFrame:
    """Rows of the files under ``path`` as a stream with a fixed schema.

    Each new file is read once; the query's checkpoint remembers which files are done.
    """
    reader = spark.readStream.schema(schema).format(fmt).options(**(options or {}))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(path)


def topic_stream(spark: SparkSession, source: str, topics: Sequence[str] | None = None,
                 fmt: str = "parquet", starting: str = "earliest",
                 options: Mapping[str, str] | None = None,
                 max_files_per_trigger: int | None = None,
                 glob: str | None = None) -> DataFrame:
    """Broker records ``topic, msg_partition, msg_offset, msg_key, msg_value, msg_ts``.

    With ``fmt="kafka"``, ``source`` is the bootstrap server list; the first run starts at
    ``starting`` ('earliest' or 'latest') and later runs at the offsets committed in the
    checkpoint. Otherwise ``source`` is a folder of topic dumps. ``options`` are those of the
    Kafka or file reader.
    """
    if fmt == "kafka":
        reader = spark.readStream.format("kafka") \
            .option("kafka.bootstrap.servers", source) \
            .option("subscribe", ",".join(topics or [])) \
            .option("startingOffsets", starting)
        for k, v in (options or {}).items():
            reader = reader.option(k, v)
        raw = reader.load()
        return raw.select("topic", F.col("partition").alias("msg_partition"),
                          F.col("offset").alias("msg_offset"), F.col("key").alias("msg_key"),
                          F.col("value").alias("msg_value"), F.col("timestamp").alias("msg_ts"))
    df = file_stream(spark, source, MESSAGE_SCHEMA, max_files_per_trigger, glob, options=options)
    if topics:
        df = df.where(F.col("topic").isin(list(topics)))
    return df


def dedupe_records(stream: DataFrame, horizon: str | None = None) -> DataFrame:
    """Drop redelivered copies of a record on a stream.

    By default every record id is kept, so that no record is lost and no copy passes,
    whatever the order and delay of delivery; keep the state in RocksDB, as it grows with
    the number of records. With ``horizon``, ids are kept for that long in producer time:
    state stays bounded, but a record that arrives more than ``horizon`` behind the newest
    producer time seen is dropped.
    """
    ids = ["topic", "msg_partition", "msg_offset"]
    if horizon is None:
        return stream.dropDuplicates(ids)
    return stream.withWatermark("msg_ts", horizon).dropDuplicatesWithinWatermark(ids)


def table_stream(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Table ``name`` under ``data_dir`` as a stream, whether stored as one parquet file
    or as a folder of files (new files in the folder arrive as new micro-batches)."""
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    static = spark.read.parquet(path)
    files = static.inputFiles()
    single = len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}.parquet")
    if single:
        return file_stream(spark, data_dir, static.schema, max_files_per_trigger,
                           glob=f"{name}.parquet")
    return file_stream(spark, path, static.schema, max_files_per_trigger)
