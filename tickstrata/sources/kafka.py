"""Source and sink for tick messages on Kafka, or on Event Hubs through its Kafka endpoint.

Both require Spark's Kafka connector (``spark-sql-kafka-0-10``) on the classpath.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, fields
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count

PLAIN_LOGIN_MODULE = "org.apache.kafka.common.security.plain.PlainLoginModule"
# Event Hubs expects this fixed username, with the connection string as the password.
EVENT_HUBS_USER = "$ConnectionString"
# Configuration values that are parsed as true.
TRUTHY_VALUES = ("1", "true", "yes", "on")


def parse_bool(value: str) -> bool:
    """Parse a boolean configuration value."""
    return value.strip().lower() in TRUTHY_VALUES


@dataclass(frozen=True)
class Security:
    """Broker authentication settings. Empty fields fall back to the Kafka client's defaults."""

    security_protocol: str = ""
    sasl_mechanism: str = ""
    sasl_username: str = ""
    sasl_password: str = field(default="", repr=False)
    sasl_jaas_config: str = field(default="", repr=False)
    sasl_login_module: str = PLAIN_LOGIN_MODULE
    ssl_endpoint_identification_algorithm: str = ""
    ssl_check_hostname: str = "true"

    @classmethod
    def from_environment(cls, environment: Mapping[str, str]) -> "Security":
        """Load each field from its ``KAFKA_<FIELD>`` variable, which keeps secrets off the command line."""
        env_values = {
            f.name: environment.get(f"KAFKA_{f.name.upper()}") for f in fields(cls)
        }
        return cls(**{name: value for name, value in env_values.items() if value})

    def login(self) -> str:
        """Return the explicit JAAS config, or build one from the credentials. Empty if neither is set."""
        if self.sasl_jaas_config.strip() or not self.sasl_password:
            return self.sasl_jaas_config.strip()
        username, password = (
            re.sub(r'(["\\])', r"\\\1", credential)
            for credential in (
                self.sasl_username.strip() or EVENT_HUBS_USER,
                self.sasl_password,
            )
        )
        return f'{self.sasl_login_module} required username="{username}" password="{password}";'

    def options(self) -> dict[str, str]:
        """Return the connector security options shared by readers and writers."""
        algorithm_key = "kafka.ssl.endpoint.identification.algorithm"
        all_options = {
            "kafka.security.protocol": self.security_protocol,
            "kafka.sasl.mechanism": self.sasl_mechanism,
            "kafka.sasl.jaas.config": self.login(),
            algorithm_key: self.ssl_endpoint_identification_algorithm,
        }
        non_empty_options = {
            name: value for name, value in all_options.items() if value
        }
        # An empty algorithm disables hostname verification in the Kafka client.
        return (
            non_empty_options
            if parse_bool(self.ssl_check_hostname)
            else non_empty_options | {algorithm_key: ""}
        )


class ReaderSettings(NamedTuple):
    """Kafka reader settings: starting offsets, data loss handling and the per-trigger rate limit."""

    starting_offsets: str = "earliest"
    fail_on_data_loss: bool = False
    max_per_trigger: int | None = None

    @classmethod
    def from_environment(cls, environment: Mapping[str, str]) -> "ReaderSettings":
        """Load settings from environment variables, using defaults for unset or empty values."""
        return cls(
            environment.get("KAFKA_STARTING_OFFSETS", "").strip() or "earliest",
            parse_bool(environment.get("KAFKA_FAIL_ON_DATA_LOSS", "")),
            int(environment.get("KAFKA_MAX_OFFSETS_PER_TRIGGER", "").strip() or 0)
            or None,
        )


@dataclass(frozen=True)
class KafkaSource:
    """Streaming source for Kafka topics. ``starting_offsets`` is ignored once the job has a checkpoint."""

    servers: str
    topics: Sequence[str]
    security: Security = Security()
    starting_offsets: str = "earliest"
    fail_on_data_loss: bool = False
    max_per_trigger: int | None = None

    def options(self) -> dict[str, str]:
        rate_limit = (
            {"maxOffsetsPerTrigger": str(self.max_per_trigger)}
            if self.max_per_trigger
            else {}
        )
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": ",".join(self.topics),
            "startingOffsets": self.starting_offsets,
            "failOnDataLoss": str(self.fail_on_data_loss).lower(),
            **rate_limit,
            **self.security.options(),
        }

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream the topics, splitting the offset ranges of high-volume partitions across tasks."""
        reader = spark.readStream.option(
            "minPartitions", spark.sparkContext.defaultParallelism
        )
        return as_messages(reader.load(format="kafka", **self.options()))


def as_messages(records: DataFrame) -> DataFrame:
    """Map Kafka connector records to the message schema."""
    return records.select(
        "topic",
        col("partition").cast("long").alias("partition_no"),
        col("offset").alias("msg_offset"),
        col("timestamp").alias("broker_ts"),
        col("key").alias("msg_key"),
        col("value").alias("payload"),
    )


@dataclass(frozen=True)
class KafkaSink:
    """Publishes each message to its topic without a key. Retries may create duplicates, which silver removes."""

    servers: str
    security: Security = Security()
    acks: str = "1"
    retries: int = 3
    linger_ms: int = 50

    def options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "kafka.acks": self.acks,
            "kafka.retries": str(self.retries),
            "kafka.linger.ms": str(self.linger_ms),
            **self.security.options(),
        }

    def send(self, messages: DataFrame) -> int:
        """Publish messages and return the number sent."""
        stats = Observation()
        records = messages.select("topic", col("payload").alias("value")).observe(
            stats, count("*").alias("count")
        )
        records.write.save(format="kafka", **self.options())
        return stats.get["count"]
