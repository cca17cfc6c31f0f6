"""Tests for Kafka connector options and record schemas. All hosts and credentials are fake."""

from pyspark.sql import DataFrameWriter

from tests.support import at, create_df, collect_rows
from tickstrata.schemas import BINARY, LONG, MESSAGE, STRING, TIMESTAMP, schema
from tickstrata.sources.kafka import (
    PLAIN_LOGIN_MODULE,
    KafkaSink,
    KafkaSource,
    ReaderSettings,
    Security,
    as_messages,
)


def test_source_defaults_to_earliest_offsets_and_tolerates_data_loss():
    assert KafkaSource("broker:9092", ["x", "y"]).options() == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "x,y",
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
    }


def test_security_settings_load_from_environment():
    environment = {
        "KAFKA_SECURITY_PROTOCOL": "SASL_SSL",
        "KAFKA_SASL_MECHANISM": "PLAIN",
        "KAFKA_SASL_PASSWORD": "open sesame",
        "KAFKA_SSL_ENDPOINT_IDENTIFICATION_ALGORITHM": "",
    }
    source = KafkaSource(
        "broker:9093", ["x"], Security.from_environment(environment), "latest", True, 70
    )
    assert source.options() == {
        "kafka.bootstrap.servers": "broker:9093",
        "subscribe": "x",
        "startingOffsets": "latest",
        "failOnDataLoss": "true",
        "maxOffsetsPerTrigger": "70",
        "kafka.security.protocol": "SASL_SSL",
        "kafka.sasl.mechanism": "PLAIN",
        "kafka.sasl.jaas.config": (
            f'{PLAIN_LOGIN_MODULE} required username="$ConnectionString" password="open sesame";'
        ),
    }
    assert "sesame" not in repr(source)


def test_reader_settings_load_from_environment():
    env_vars = (
        "KAFKA_STARTING_OFFSETS",
        "KAFKA_FAIL_ON_DATA_LOSS",
        "KAFKA_MAX_OFFSETS_PER_TRIGGER",
    )
    assert ReaderSettings.from_environment(
        dict(zip(env_vars, ("latest", "TRUE", "70")))
    ) == ("latest", True, 70)
    assert ReaderSettings.from_environment(dict.fromkeys(env_vars[:2], "")) == (
        "earliest",
        False,
        None,
    )


def test_login_builds_jaas_config():
    assert Security(sasl_username="only-a-name").login() == ""
    assert (
        Security(sasl_password="unused", sasl_jaas_config=" Own required; ").login()
        == "Own required;"
    )
    escaped = Security(
        sasl_username='a"b', sasl_password="c\\d", sasl_login_module="Shaded"
    ).login()
    assert escaped == r'Shaded required username="a\"b" password="c\\d";'


def test_hostname_verification_can_be_disabled():
    assert Security(ssl_check_hostname=" Yes ").options() == {}
    assert Security(ssl_check_hostname="off").options() == {
        "kafka.ssl.endpoint.identification.algorithm": ""
    }


def test_kafka_records_map_to_message_schema(spark):
    kafka_schema = schema(
        key=BINARY,
        value=BINARY,
        topic=STRING,
        partition=LONG,
        offset=LONG,
        timestamp=TIMESTAMP,
    )
    messages = as_messages(
        create_df(spark, [(None, b"{}", "x", 1, 2, at())], kafka_schema)
    )
    assert messages.schema == MESSAGE
    assert collect_rows(messages) == [("x", 1, 2, at(), None, b"{}")]


def test_sink_sends_unkeyed_records_with_default_options(spark, monkeypatch):
    save_calls = []
    original_save = DataFrameWriter.save
    rows_evaluated = spark.sparkContext.accumulator(0)

    def capture_save(writer, **options):
        save_calls.append((writer._df, options))
        original_save(writer, format="noop", mode="append")

    def count_rows(batches):
        for batch in batches:
            rows_evaluated.add(len(batch))
            yield batch

    monkeypatch.setattr(DataFrameWriter, "save", capture_save)
    messages = create_df(spark, [("x", 1, 2, at(), b"k", b"{}")], MESSAGE).mapInArrow(
        count_rows, MESSAGE
    )
    assert KafkaSink("broker:9092").send(messages) == 1 == rows_evaluated.value
    ((records, options),) = save_calls
    assert (records.columns, collect_rows(records)) == (
        ["topic", "value"],
        [("x", b"{}")],
    )
    assert options == {
        "format": "kafka",
        "kafka.bootstrap.servers": "broker:9092",
        "kafka.acks": "1",
        "kafka.retries": "3",
        "kafka.linger.ms": "50",
    }
