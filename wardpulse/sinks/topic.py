"""Publish encoded reports to Kafka or to a directory that emulates the topic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardpulse.config import JobConfig
from wardpulse.sinks.tables import publish


def to_kafka(records_df: DataFrame) -> DataFrame:
    """Map encoded reports to the columns expected by Spark's Kafka sink."""
    return records_df.select(
        F.col("msg_key").alias("key"), F.col("msg_value").alias("value")
    )


def produce(records_df: DataFrame, config: JobConfig) -> None:
    """Write ``msg_key`` and ``msg_value`` to the configured Kafka topic from the executors."""
    options = {
        "kafka.bootstrap.servers": config.bootstrap_servers,
        "topic": config.topic,
    }
    to_kafka(records_df).write.format("kafka").options(**options).save()


def publish_records(
    records_df: DataFrame, path: str, config: JobConfig | None = None
) -> DataFrame:
    """Publish records to ``path``, and to Kafka if ``config`` is given. Return the stored records."""
    published_df = publish(records_df, path)
    if config:
        produce(published_df, config)
    return published_df
