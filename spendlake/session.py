"""Helpers for configuring Spark sessions and running Spark jobs concurrently."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The default codegen cache is too small to reuse one warehouse load's classes in the next.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a call site for each column expression slows down every micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with :data:`RECOMMENDED_SETTINGS`, overridden by ``settings``.

    The settings only affect speed and memory use: results are the same in any session.
    """
    builder = SparkSession.builder.appName("spendlake")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session."""
    unset_keys = [name for name in settings if spark.conf.get(name, None) is None]
    try:
        for name in unset_keys:
            spark.conf.set(name, settings[name])
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)


def object_store_settings(
    endpoint: str | None = None,
    access_key: str | None = None,
    secret_key: str | None = None,
    region: str | None = None,
) -> dict[str, str]:
    """Return session settings for ``s3a://`` paths on an S3-compatible store.

    A custom endpoint uses path-style access. Omitted options fall back to Hadoop's defaults,
    which include the usual AWS environment variables and instance roles.
    """
    options = {
        "endpoint": endpoint,
        "path.style.access": "true" if endpoint else None,
        "access.key": access_key,
        "secret.key": secret_key,
        "endpoint.region": region,
    }
    return {
        f"spark.hadoop.fs.s3a.{name}": value for name, value in options.items() if value
    }


def run_concurrently[T](
    spark: SparkSession, actions: Mapping[str, Callable[[], T]]
) -> dict[str, T]:
    """Run independent Spark actions concurrently and return their results by name.

    This lets jobs on small tables use executors that a large job leaves idle. Waits for all
    actions to finish before returning or raising.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = {
            name: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action)
            )
            for name, action in actions.items()
        }
    return {name: future.result() for name, future in futures.items()}
