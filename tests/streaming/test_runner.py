import pytest
from pyspark.errors import StreamingQueryException

from roadpulse.streaming.runner import for_each_batch, start, await_queries


def test_first_failure_stops_other_queries(spark, warehouse):
    rate_stream = spark.readStream.load(format="rate")
    healthy_query = start(
        rate_stream.writeStream.format("noop"), warehouse, "healthy", "1 second"
    )
    failing_query = for_each_batch(
        rate_stream, lambda *_: 1 / 0, warehouse, "failing", "1 second"
    )
    with pytest.raises(StreamingQueryException, match="ZeroDivisionError"):
        await_queries(healthy_query, failing_query)
    assert not healthy_query.isActive
