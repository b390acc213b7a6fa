"""Streaming jobs that maintain each user's latest details and shopping sessions."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendlake.operators.keyed import lookup_join, salted_join
from spendlake.operators.messages import extract_loadable_rows
from spendlake.operators.star import deduplicate_transactions
from spendlake.operators.users import get_latest_user_details
from spendlake.schemas import GOLD_TABLES, USER_ATTRIBUTES
from spendlake.sources.merging import UpsertTable, insert_absent, range_might_contain
from spendlake.sources.scratch import materialize
from spendlake.sources.table_set import LOAD_NO, Load, Snapshot
from spendlake.streaming.job import StreamJob


class LatestUserDetails(StreamJob):
    """Upserts each user's latest attributes by event time. Older rows are ignored."""

    schemas = {
        "users": {
            **GOLD_TABLES["dim_user"].columns,
            "as_of": "timestamp_ntz",
            **LOAD_NO,
        }
    }
    table = UpsertTable("users", key=["user_id"], order=["as_of", "load_no"])

    def start_from(self, loadable: DataFrame) -> None:
        """Seed the users table from rows that predate the stream."""
        self.tables.seed("users", get_latest_user_details(loadable))

    def transform(self, messages: DataFrame) -> DataFrame:
        return extract_loadable_rows(messages)

    def write(self, batch: DataFrame, load: Load) -> None:
        self.table.upsert(load, get_latest_user_details(batch))

    def users(self) -> DataFrame:
        """Return the current row for each user."""
        return self.table.read(self.tables.snapshot()).drop("load_no")

    def changes_since(self, load_no: int) -> DataFrame:
        """Return current rows marked ``inserted``, ``updated`` or ``unchanged`` since a load."""
        attributes = f"struct({', '.join(USER_ATTRIBUTES)})"
        previous = self.table.read(self.tables.snapshot(load_no))
        action = f"IF(was IS NULL, 'inserted', IF(was <=> {attributes}, 'unchanged', 'updated'))"
        return (
            self.users()
            .join(
                previous.selectExpr("user_id", f"{attributes} AS was"),
                "user_id",
                "left",
            )
            .withColumn("action", F.expr(action))
            .drop("was")
        )


def _sessionize(visits: DataFrame, max_pause: timedelta) -> DataFrame:
    """Count visits per user, time bucket and merchant, and assign each a ``session_start``.

    A user's rows in one tumbling window of length ``max_pause`` always share a session. They are
    pre-aggregated, so the window function sees one row per bucket even for a hot user.
    """
    bucket = F.window(
        "transaction_date", f"{max_pause // timedelta(microseconds=1)} microseconds"
    )
    merchant_visits = visits.groupBy(
        "user_id", bucket.alias("stretch"), "merchant"
    ).agg(
        F.expr("min(transaction_date) AS first_at"),
        F.expr("max(transaction_date) AS last_at"),
        F.expr("count(*) AS visits"),
    )
    buckets = merchant_visits.groupBy("user_id", "stretch").agg(
        F.expr("min(first_at) AS first_at"), F.expr("max(last_at) AS last_at")
    )
    window = Window.partitionBy("user_id").orderBy("first_at")
    continues_session = F.col("first_at") - F.lag("last_at").over(window) <= F.lit(
        max_pause
    )
    session_start = F.max(
        F.when(F.col("goes_on"), None).otherwise(F.col("first_at"))
    ).over(window)
    session_starts = buckets.withColumn("goes_on", continues_session).select(
        "user_id", "stretch", session_start.alias("session_start")
    )
    return lookup_join(merchant_visits, session_starts, ["user_id", "stretch"]).drop(
        "stretch", "first_at"
    )


def _with_merged_start(sessions: DataFrame, max_pause: timedelta) -> DataFrame:
    """Add ``merged_start``, shared by sessions that overlap or are at most ``max_pause`` apart."""
    window = Window.partitionBy("user_id").orderBy("session_start", "is_stored")
    max_prev_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = sessions.withColumn(
        "goes_on", F.col("session_start") - max_prev_end <= F.lit(max_pause)
    )
    merged_start = F.max(F.expr("IF(goes_on, NULL, session_start)")).over(window)
    return flagged.withColumn("merged_start", merged_start).drop("goes_on")


def _epoch_day(timestamp: Column) -> Column:
    return F.unix_date(timestamp.cast("date"))


class UserSessions(StreamJob):
    """Maintains each user's shopping sessions, split at inactivity gaps over ``max_pause``.

    A late row can start, extend or merge sessions. Each batch is sessionized independently and
    then merged with the stored sessions of the same days. Each session's merchants are stored in
    a separate table, so old visits are never rescanned, however long a session lasts.
    """

    _VISIT = {
        "user_id": "string",
        "transaction_date": "timestamp_ntz",
        "merchant": "string",
    }
    _KEY = {"user_id": "string", "session_start": "timestamp_ntz"}
    _FIGURES = {
        "session_end": "timestamp_ntz",
        "transactions": "bigint",
        "merchants": "bigint",
    }
    schemas = {
        "visits": {"transaction_id": "string", **_VISIT},
        "sessions": {
            **_KEY,
            **_FIGURES,
            "first_day": "int",
            "last_day": "int",
            **LOAD_NO,
        },
        "merchants": {**_KEY, "merchant": "string", "first_day": "int"},
    }
    compacted = {
        "visits": ["transaction_id"],
        "sessions": ["last_day", *_KEY],
        "merchants": ["first_day", *_KEY, "merchant"],
    }
    table = UpsertTable("sessions", list(_KEY), is_live="transactions > 0")

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        max_pause: timedelta = timedelta(minutes=30),
    ):
        super().__init__(spark, root)
        self.max_pause = max_pause

    def transform(self, messages: DataFrame) -> DataFrame:
        return extract_loadable_rows(messages)

    def write(self, batch: DataFrame, load: Load) -> None:
        if not insert_absent(
            load,
            "visits",
            deduplicate_transactions(batch, *self._VISIT),
            ["transaction_id"],
        ):
            return
        new_visits = materialize(
            _sessionize(load.written("visits"), self.max_pause), "visits"
        )
        new_sessions = new_visits.groupBy(*self._KEY).agg(
            F.expr("max(last_at) AS session_end"),
            F.expr("sum(visits) AS transactions"),
            F.expr("false AS is_stored"),
        )
        candidates = new_sessions.unionByName(
            self._within_reach(load.before, new_sessions).select(*new_sessions.columns)
        )
        partial_sessions = materialize(
            _with_merged_start(candidates, self.max_pause), "sessions"
        )
        merchants = materialize(
            self._merged_merchants(load.before, new_visits, partial_sessions),
            "merchants",
        )
        self._store(load, partial_sessions, merchants)

    def sessions(self) -> DataFrame:
        """Return the current sessions."""
        return self.table.current(self.tables.read("sessions")).select(
            *self._KEY, *self._FIGURES
        )

    def _within_reach(self, snapshot: Snapshot, new_sessions: DataFrame) -> DataFrame:
        """Return the stored sessions that are candidates for merging with ``new_sessions``.

        A candidate shares a user and a day with a new session padded by ``max_pause``. Sessions
        only grow, so if an old version of a session matches, its latest version does too.
        """
        gap = F.lit(self.max_pause)
        days = F.sequence(
            _epoch_day(F.col("session_start") - gap),
            _epoch_day(F.col("session_end") + gap),
        )
        user_days = new_sessions.select(
            "user_id", F.explode(days).alias("day")
        ).distinct()
        day_filter = range_might_contain(
            user_days.select("day").distinct(), "first_day", "last_day"
        )
        versions = snapshot.read("sessions").filter(day_filter)
        by_day = versions.withColumn(
            "day", F.expr("explode(sequence(first_day, last_day))")
        )
        matched = self.table.current(
            by_day.join(user_days, ["user_id", "day"], "left_semi")
        )
        return matched.withColumn("is_stored", F.lit(True))

    def _merged_merchants(
        self, snapshot: Snapshot, new_visits: DataFrame, partial_sessions: DataFrame
    ) -> DataFrame:
        """Return each merged session's merchants; ``is_listed`` marks those stored under it."""
        days = (
            partial_sessions.filter("is_stored")
            .select(_epoch_day(F.col("session_start")))
            .distinct()
        )
        stored_merchants = snapshot.read("merchants").filter(
            range_might_contain(days, "first_day", "first_day")
        )
        new_merchants = new_visits.filter("merchant IS NOT NULL").select(
            *self._KEY, "merchant"
        )
        all_merchants = stored_merchants.unionByName(
            new_merchants, allowMissingColumns=True
        )
        merged_starts = partial_sessions.select(*self._KEY, "merged_start").distinct()
        return (
            salted_join(all_merchants, merged_starts, list(self._KEY), "merchant")
            .groupBy("user_id", "merged_start", "merchant")
            .agg(
                F.expr(
                    "any(first_day IS NOT NULL AND session_start = merged_start) is_listed"
                )
            )
            .withColumnRenamed("merged_start", "session_start")
        )

    def _store(
        self, load: Load, partial_sessions: DataFrame, merchants: DataFrame
    ) -> None:
        merchant_counts = merchants.groupBy(*self._KEY).agg(
            F.expr("count(*) AS merchants")
        )
        merged = partial_sessions.groupBy(
            "user_id", F.expr("merged_start AS session_start")
        ).agg(
            F.expr("max(session_end) AS session_end"),
            F.expr("sum(transactions) AS transactions"),
        )
        superseded = partial_sessions.filter(
            "is_stored AND session_start != merged_start"
        )
        tombstones = superseded.selectExpr(
            *self._KEY, "session_end", "0L AS transactions"
        )
        changes = (
            merged.unionByName(tombstones)
            .join(merchant_counts, list(self._KEY), "left")
            .fillna(0)
        )

        first_day = _epoch_day(F.col("session_start"))
        last_day = _epoch_day(F.col("session_end"))
        load.append(
            "sessions",
            changes.withColumns({"first_day": first_day, "last_day": last_day}),
        )
        merchants_to_insert = merchants.filter("NOT is_listed")
        load.append("merchants", merchants_to_insert.withColumn("first_day", first_day))
