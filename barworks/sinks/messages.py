"""Bars as keyed JSON messages, and publishing them to a topic through Spark's Kafka sink."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

#: Producer settings: at-least-once delivery with retries, a short linger and a request timeout.
PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.retries": "5",
    "kafka.linger.ms": "10",
    "kafka.request.timeout.ms": "30000",
}


def json_value(columns: list[str]) -> Column:
    """JSON object of the columns in order; nulls are written as null, dates as YYYY-MM-DD."""
    return F.to_json(
        F.struct(*[F.col(c) for c in columns]),
        {"ignoreNullFields": "false", "dateFormat": "yyyy-MM-dd"},
    )


def json_messages(df: DataFrame, key: str = "symbol") -> DataFrame:
    """(key, value) messages: the key column as text and every column as a JSON object."""
    return df.select(F.col(key).cast("string").alias("key"), json_value(df.columns).alias("value"))


def publish(messages: DataFrame, topic: str, servers: str | None = None, fmt: str = "kafka",
            path: str | None = None) -> int:
    """Sends the messages and returns how many were sent; a send error fails the job.

    ``fmt`` other than kafka writes the same records to files at ``path`` (used where no broker
    is reachable), compressed. Empty input sends nothing and succeeds.
    """
    obs = Observation()
    records = messages.select("key", "value").observe(obs, F.count(F.lit(1)).alias("sent"))
    writer = records.write.format(fmt)
    if fmt == "kafka":
        if not servers:
            raise ValueError("bootstrap servers are required to publish to a topic")
        writer.option("kafka.bootstrap.servers", servers).option("topic", topic).options(
            **PRODUCER_OPTIONS
        ).save()
    else:
        writer.mode("append").option("compression", "gzip").save(path)
    return int(obs.get.get("sent", 0))
