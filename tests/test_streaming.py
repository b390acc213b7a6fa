"""Tests that streaming results are unaffected by batch boundaries, crashes and restarts."""

import json
import random
from collections import Counter
from datetime import timedelta
from itertools import batched

import pytest
from pyspark.errors import StreamingQueryException

from spendlake.operators.messages import extract_loadable_rows
from spendlake.operators.star import deduplicate_transactions
from spendlake.plans import streams
from spendlake.plans.streams_sql import EXACT_MERCHANT_MESSAGES
from spendlake.sources.merging import compact_tables
from spendlake.sources.topics import FolderTopic
from spendlake.streaming.monitors import (
    MerchantHeavyHitters,
    QualityAlerts,
    VelocityAlerts,
)
from spendlake.streaming.replay import replay
from spendlake.streaming.transactions import HourlyCategorySpend
from spendlake.streaming.users import UserSessions
from tests.support import (
    BASE_TIMESTAMP,
    VALID_RECORD,
    to_multiset,
    create_messages_df,
    run_sql,
)


@pytest.fixture(scope="module")
def messages(spark):
    """Create out-of-order messages for a few users, including duplicate transaction IDs."""
    rng = random.Random(8)
    records = (
        {
            **VALID_RECORD,
            "user_id": rng.choice("aaabcd"),
            "transaction_id": f"T{rng.randrange(150)}",
            "transaction_date": str(
                BASE_TIMESTAMP + timedelta(minutes=rng.randrange(30) ** 2 // 10 * 10)
            ),
            "merchant": rng.choice(["Inn", "Cafe", None]),
        }
        for _ in range(180)
    )
    return create_messages_df(spark, map(json.dumps, records))


def _apply_in_batches(job, messages_df, size):
    for batch_id, start in enumerate(range(0, messages_df.count(), size)):
        batch_df = messages_df.filter(
            messages_df.msg_offset.between(start, start + size - 1)
        )
        job.apply_batch(job.transform(batch_df), batch_id)


def _raise_connection_error():
    raise ConnectionError


@pytest.mark.parametrize(
    ("job_type", "result"),
    [
        (HourlyCategorySpend, HourlyCategorySpend.totals),
        (QualityAlerts, QualityAlerts.metrics),
        (VelocityAlerts, VelocityAlerts.alerts),
    ],
)
def test_batch_redelivery_is_idempotent(spark, tmp_path, messages, job_type, result):
    topic = FolderTopic(spark, f"{tmp_path}/topic")
    job = job_type(spark, f"{tmp_path}/job")
    with pytest.raises(StreamingQueryException):
        replay(
            messages,
            topic,
            lambda stream: job.start(
                stream, None, _raise_connection_error
            ).awaitTermination(),
        )

    restarted_job = job_type(spark, f"{tmp_path}/job")
    replay(messages, topic, restarted_job.drain)

    baseline_job = job_type(spark, f"{tmp_path}/undisturbed")
    baseline_job.apply_batch(baseline_job.transform(messages), 0)
    assert (
        to_multiset(result(restarted_job))
        == to_multiset(result(baseline_job))
        != Counter()
    )


def test_replay_processes_only_newly_appended_messages(spark, tmp_path, messages):
    topic = FolderTopic(spark, f"{tmp_path}/topic")
    job = QualityAlerts(spark, f"{tmp_path}/job")
    replay(messages.filter("msg_offset < 50"), topic, job.drain, segments=1)
    replay(messages, topic, job.drain, segments=1)
    assert job.metrics().first().messages == messages.count()


def test_job_fails_to_resume_without_checkpoint(spark, tmp_path, messages):
    job = QualityAlerts(spark, f"{tmp_path}/job")
    job.apply_batch(job.transform(messages), 0)
    with pytest.raises(RuntimeError, match="numbered anew"):
        job.drain(FolderTopic(spark, f"{tmp_path}/topic").stream())


def _compute_expected_sessions(events, session_gap):
    sessions = []
    for user, event_time, merchant in sorted(events, key=lambda event: event[:2]):
        if (
            not sessions
            or sessions[-1][0] != user
            or event_time - sessions[-1][1][-1] > session_gap
        ):
            sessions.append((user, [], set()))
        sessions[-1][1].append(event_time)
        sessions[-1][2].add(merchant)
    return [
        (user, times[0], times[-1], len(times), len(merchants - {None}))
        for user, times, merchants in sessions
    ]


def test_incremental_sessions_match_batch_sessionization(spark, tmp_path, messages):
    job = UserSessions(spark, str(tmp_path))
    _apply_in_batches(job, messages, size=45)

    events_df = deduplicate_transactions(
        extract_loadable_rows(messages), "user_id", "transaction_date", "merchant"
    )
    rows = events_df.select("user_id", "transaction_date", "merchant").collect()
    assert to_multiset(job.sessions()) == to_multiset(
        _compute_expected_sessions(rows, job.max_pause)
    )


def test_late_events_merge_into_multi_day_sessions(spark, tmp_path):
    rng = random.Random(9)
    session_gap = timedelta(hours=7)
    events = [
        (
            rng.choice("AB"),
            BASE_TIMESTAMP + timedelta(hours=rng.randrange(400)),
            merchant,
        )
        for merchant in rng.choices([None, *"pqrstuvw"], k=200)
    ]
    record_overrides = [
        {
            "transaction_id": str(n),
            "user_id": user,
            "transaction_date": str(event_time),
            "merchant": name,
        }
        for n, (user, event_time, name) in enumerate(events)
    ]
    job = UserSessions(spark, str(tmp_path), session_gap)
    for batch_id, batch in enumerate(batched(record_overrides, 50)):
        payloads = [json.dumps(VALID_RECORD | overrides) for overrides in batch]
        job.apply_batch(
            job.transform(create_messages_df(spark, payloads, 50 * batch_id)), batch_id
        )
        compact_tables(job.tables, job.compacted, max_folders=2)

    expected = _compute_expected_sessions(events, session_gap)
    assert to_multiset(job.sessions()) == to_multiset(expected)
    assert max(end - start for _, start, end, *_ in expected) > timedelta(days=2)


def test_heavy_hitter_counters_respect_capacity_and_error_bound(spark, tmp_path):
    # The "steady" merchant is never the most frequent in a batch, but is a heavy hitter overall.
    merchants = []
    for batch_id in range(4):
        merchants += ["steady"] * 20 + [f"burst{batch_id}"] * 30
        merchants += [f"rare{batch_id}-{index // 2}" for index in range(50)]
    messages_df = create_messages_df(
        spark, [json.dumps({"merchant": name}) for name in merchants]
    )
    job = MerchantHeavyHitters(spark, str(tmp_path), counters=9)
    _apply_in_batches(job, messages_df, size=100)

    counters = dict(job.tables.read("counters").collect())
    assert len(counters) <= 9
    assert all(
        0 <= exact_count - counters.get(name, 0) <= 40
        for name, exact_count in Counter(merchants).items()
    )
    assert ("steady", counters["steady"], 400) in job.merchants(
        min_share=0.19
    ).collect()


def test_finds_heavy_hitter_merchants_in_sample_stream(spark, data_dir):
    folder = data_dir / "sf0.01"
    exact_counts = dict(run_sql(folder, EXACT_MERCHANT_MESSAGES).fetchall())
    total = sum(exact_counts.values())

    result_rows = streams.approx_heavy_merchants(spark, str(folder)).collect()

    heavy_hitters = {
        name for name in exact_counts if exact_counts[name] > 0.005 * total
    }
    assert heavy_hitters <= {row.merchant for row in result_rows}
    for merchant, estimate, messages_seen in result_rows:
        assert exact_counts[merchant] >= 0.004 * total
        assert abs(estimate - exact_counts[merchant]) <= 0.001 * total
        assert messages_seen == total
