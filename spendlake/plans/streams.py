"""Jobs that replay the message log through a streaming job and return its stored output.

The stream is stopped and restarted after each of the replay's ``segments``.
"""

from pyspark.sql import DataFrame, SparkSession

from spendlake.plans.inputs import Inputs, resolve_output_root
from spendlake.schemas import FACT
from spendlake.sources.topics import FolderTopic
from spendlake.streaming.job import StreamJob
from spendlake.streaming.monitors import (
    MerchantHeavyHitters,
    QualityAlerts,
    VelocityAlerts,
)
from spendlake.streaming.replay import replay
from spendlake.streaming.transactions import HourlyCategorySpend, NewTransactions
from spendlake.streaming.users import LatestUserDetails, UserSessions


def upsert_user_latest(
    spark: SparkSession, tables_dir: str, output: str | None = None, segments: int = 2
) -> DataFrame:
    """Upsert the stream into the latest user details from bronze and return the changes."""
    inputs = Inputs(spark, tables_dir)
    job = LatestUserDetails(spark, resolve_output_root(spark, output))
    job.start_from(inputs.loadable)
    _run(job, inputs, segments)
    job.table.fold(job.tables)
    return job.changes_since(load_no=1)


def stream_new_transactions(
    spark: SparkSession, tables_dir: str, output: str | None = None, segments: int = 2
) -> DataFrame:
    """Append streamed transactions with new ids to the facts built from bronze and return them."""
    inputs = Inputs(spark, tables_dir)
    job = NewTransactions(spark, resolve_output_root(spark, output))
    job.start_from(inputs.star[FACT])
    _run(job, inputs, segments)
    return job.facts().filter("msg_offset IS NOT NULL")


def stream_hourly_category_spend(
    spark: SparkSession, tables_dir: str, output: str | None = None, segments: int = 2
) -> DataFrame:
    """Label streamed transactions and aggregate hourly spend by category and currency."""
    inputs = Inputs(spark, tables_dir)
    job = HourlyCategorySpend(
        spark, resolve_output_root(spark, output), inputs.classifier
    )
    _run(job, inputs, segments)
    return job.totals()


def stream_quality_alerts(
    spark: SparkSession, tables_dir: str, output: str | None = None, segments: int = 2
) -> DataFrame:
    """Monitor the hourly rate of malformed and invalid messages and alert above 20%."""
    job = QualityAlerts(spark, resolve_output_root(spark, output))
    _run(job, Inputs(spark, tables_dir), segments)
    return job.metrics()


def stream_velocity_alerts(
    spark: SparkSession, tables_dir: str, output: str | None = None, segments: int = 2
) -> DataFrame:
    """Flag the users who make five or more transactions within ten minutes."""
    job = VelocityAlerts(spark, resolve_output_root(spark, output))
    _run(job, Inputs(spark, tables_dir), segments)
    job.table.fold(job.tables)
    return job.alerts()


def stream_user_sessions(
    spark: SparkSession, tables_dir: str, output: str | None = None, segments: int = 2
) -> DataFrame:
    """Sessionize each user's streamed transactions with a 30-minute inactivity gap."""
    job = UserSessions(spark, resolve_output_root(spark, output))
    _run(job, Inputs(spark, tables_dir), segments)
    return job.sessions()


def approx_heavy_merchants(
    spark: SparkSession, tables_dir: str, output: str | None = None, segments: int = 2
) -> DataFrame:
    """Track the merchants with over 0.5% of the stream's messages, in bounded memory."""
    job = MerchantHeavyHitters(spark, resolve_output_root(spark, output))
    _run(job, Inputs(spark, tables_dir), segments)
    return job.merchants()


def _run(job: StreamJob, inputs: Inputs, segments: int) -> None:
    topic = FolderTopic(job.tables.spark, f"{job.tables.root}/topic")
    replay(inputs.table("topic_messages"), topic, job.drain, segments)
