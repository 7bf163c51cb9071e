"""Broker options, checked without a broker."""

from lexistream.sources.broker import KafkaTopic


def test_kafka_options():
    t = KafkaTopic("broker:9092", "^sentences$")
    assert t.stream_options() == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribePattern": "^sentences$",
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
    }
    assert t.batch_options()["endingOffsets"] == "latest"
    assert t.sink_options("results") == {"kafka.bootstrap.servers": "broker:9092", "topic": "results"}
