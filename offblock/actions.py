"""Helpers for running multiple Spark actions and collecting metrics without an extra pass."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from offblock.functions.columns import alias_columns

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Any]]
) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order.

    The first runs on the calling thread, where Spark can resolve the session's Python data sources.
    """
    first_action, *other_actions = actions
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action))
            for action in other_actions
        ]
        return [first_action(), *(future.result() for future in futures)]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the context. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def dropping_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as soon as each action in the context completes."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def observe_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Attach an observation that collects `metrics` and a `rows` count during the next action.

    Do not add a shuffle downstream: task retries are counted once only in a job's final stage.
    """
    observation = Observation()
    return (
        rows.observe(observation, *alias_columns(rows=count("*"), **metrics)),
        observation,
    )
