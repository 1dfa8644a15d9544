"""Test that task failures and retries, such as after executor loss, do not change results."""

import pytest
from pyspark import TaskContext

from offblock.model.screening import set_aside
from offblock.model.training import train
from offblock.schemas import FLIGHT_SCHEMA
from offblock.sources.tables import read_table_with_row_key
from offblock.sources.topics import FolderBroker
from offblock.streaming.publishing import to_messages
from tests.helpers import (
    NAN,
    to_multiset,
    collect_as_dicts,
    flight,
    random_flights,
    write_parquet,
)


@pytest.fixture
def flights(spark, tmp_path):
    for part in range(3):
        rows = [*random_flights(400, seed=part), flight(dist=NAN), {}]
        write_parquet(
            tmp_path / "train_flights.parquet" / f"{part}.parquet", rows, FLIGHT_SCHEMA
        )
    return read_table_with_row_key(spark, str(tmp_path), "train_flights")


@pytest.fixture
def unreliable(flights, tmp_path):
    """Wrap `flights` so that each task's first attempt fails after emitting its rows."""

    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            (tmp_path / "failed").touch()
            raise OSError("executor lost")

    yield flights.mapInArrow(fail_once, flights.schema)
    assert (tmp_path / "failed").exists()


def test_task_retries_do_not_change_trained_model(flights, unreliable):
    assert train(unreliable) == train(flights)


def test_rejected_flights_are_stored_and_counted_once(spark, unreliable, tmp_path):
    counts = set_aside(unreliable, None, str(tmp_path / "aside"))
    assert (counts["unreadable"], counts["missing_feature"]) == (3, 3)
    assert spark.read.parquet(str(tmp_path / "aside")).count() == 6


def test_every_message_is_published_and_counted_once(
    spark, flights, unreliable, tmp_path
):
    broker = FolderBroker(spark, str(tmp_path / "topics"))
    assert broker.publish(to_messages(unreliable), "flights") == flights.count()
    published_df = broker.messages("flights")
    assert to_multiset(collect_as_dicts(published_df.select("payload"))) == to_multiset(
        collect_as_dicts(to_messages(flights))
    )
    assert published_df.select("message_id").distinct().count() == flights.count()
