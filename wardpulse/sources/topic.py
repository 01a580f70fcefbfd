"""Stream raw report records from Kafka or from a directory that emulates the topic."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardpulse import files
from wardpulse.config import EARLIEST, LATEST, JobConfig
from wardpulse.schemas import LONG, TABLE_SCHEMAS, schema_of
from wardpulse.sources.tables import (
    repartition_if_few_row_groups,
    stream_files,
    resolve_table_path,
)


def build_kafka_options(config: JobConfig) -> dict[str, str]:
    """Build the Kafka source options. Starting offsets apply only when there is no checkpoint."""
    options = {
        "kafka.bootstrap.servers": config.bootstrap_servers,
        "subscribe": config.topic,
        "startingOffsets": config.starting_offsets,
        "failOnDataLoss": str(config.fail_on_data_loss).lower(),
    }
    if config.max_offsets_per_trigger:
        options["maxOffsetsPerTrigger"] = str(config.max_offsets_per_trigger)
    return options


def from_kafka(records_df: DataFrame) -> DataFrame:
    """Map the Kafka source columns to the ``report_topic`` schema."""
    return records_df.select(
        F.col("partition").cast("long").alias("partition_id"),
        F.col("offset").alias("msg_offset"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
        F.col("timestamp").alias("kafka_ts"),
    )


def stream_topic_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the ``report_topic`` table, repartitioned for decoding if needed."""
    path = resolve_table_path(spark, data_dir, "report_topic")
    return repartition_if_few_row_groups(
        stream_files(spark, path, "report_topic"), path
    )


def _save_starting_offsets(
    spark: SparkSession, source_dir: str, start_dir: str
) -> None:
    """Save the latest offset of each topic partition in ``source_dir``, unless already saved."""
    schema = TABLE_SCHEMAS["report_topic"]
    try:
        existing_df = spark.read.schema(schema).parquet(source_dir)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        existing_df = spark.createDataFrame([], schema)
    offsets_df = existing_df.groupBy("partition_id").agg(
        F.max("msg_offset").alias("last_skipped")
    )
    files.write_if_absent(spark, start_dir, offsets_df.write.parquet)


def _read_folder_as_topic(spark: SparkSession, config: JobConfig) -> DataFrame:
    """Stream a directory as a topic. As in Kafka, starting offsets apply only to the first run."""
    if config.starting_offsets not in (EARLIEST, LATEST):
        raise ValueError(f"A folder can only be read from {EARLIEST} or {LATEST}")
    start_dir = f"{config.checkpoint_dir}/start"
    has_checkpoint = files.exists(spark, f"{config.checkpoint_dir}/offsets")
    if config.starting_offsets == LATEST and not has_checkpoint:
        _save_starting_offsets(spark, config.source_dir, start_dir)
    records_df = stream_files(spark, config.source_dir, "report_topic")
    if files.exists(spark, start_dir):
        offsets_df = spark.read.schema(
            schema_of(partition_id=LONG, last_skipped=LONG)
        ).parquet(start_dir)
        is_new = F.col("last_skipped").isNull() | (
            F.col("msg_offset") > F.col("last_skipped")
        )
        records_df = (
            records_df.join(offsets_df, "partition_id", "left")
            .filter(is_new)
            .drop("last_skipped")
        )
    return repartition_if_few_row_groups(records_df, config.source_dir)


def read_topic(spark: SparkSession, config: JobConfig) -> DataFrame:
    """Stream the configured topic with the ``report_topic`` schema.

    High-volume topic partitions are split across tasks so that decoding uses the whole cluster.
    """
    if config.source_dir:
        return _read_folder_as_topic(spark, config)
    reader = spark.readStream.format("kafka").options(**build_kafka_options(config))
    return from_kafka(
        reader.option("minPartitions", spark.sparkContext.defaultParallelism).load()
    )
