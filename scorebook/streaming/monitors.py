"""Monitoring jobs for the live feed: alerts, scoring rate, play sessions and corrections."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorebook.functions import cricket
from scorebook.functions.numbers import total
from scorebook.operators.rows import filter_not_null
from scorebook.operators.totals import sum_by
from scorebook.plans.registers import with_player_name
from scorebook.schemas import DELIVERY_KEY, FLAG, ID, TIMESTAMP, INT, TEXT, build_schema
from scorebook.streaming.job import IncrementalStreamJob
from scorebook.streaming.messages import deduplicate_messages, is_first_entry


def _to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def _elapsed_micros(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def _time_bucket_start(time_col: str, bucket_size: timedelta) -> Column:
    """Round ``time_col`` down to the start of its time bucket, in epoch microseconds."""
    micros = F.unix_micros(time_col)
    return micros - F.pmod(micros, F.lit(_to_micros(bucket_size)))


class HighImpactAlerts(IncrementalStreamJob):
    """Emit one alert, with player names, per message that reports a legal high-impact ball.

    A correction raises its own alert and does not retract earlier ones. The players table is
    filtered to the batch's players before the shuffle, so that small batches stay cheap.
    """

    SCHEMA = build_schema(
        event_id=ID,
        match_id=ID,
        innings_no=INT,
        over_id=INT,
        ball_id=INT,
        reason=TEXT,
        striker_name=TEXT,
        bowler_name=TEXT,
    )

    def __init__(self, spark: SparkSession, location: str, players: DataFrame) -> None:
        super().__init__(spark, location, self.SCHEMA)
        self.players = players

    def news(self, stream: DataFrame) -> DataFrame:
        reason = (
            F.when(F.col("bowler_wicket"), "wicket").otherwise("runs").alias("reason")
        )
        high_impact = stream.filter(
            ~F.col("voided") & cricket.is_legal() & cricket.is_high_impact()
        )
        return deduplicate_messages(
            high_impact.select("event_id", *DELIVERY_KEY, "striker", "bowler", reason)
        )

    def changes(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        player_ids = batch_df.select(
            F.explode(F.array("striker", "bowler")).alias("player_id")
        )
        players = self.players.join(player_ids.distinct(), "player_id", "left_semi")
        alerts = with_player_name(batch_df, players, "striker", "striker_name")
        return with_player_name(alerts, players, "bowler", "bowler_name")


class ScoringWindows(IncrementalStreamJob):
    """Aggregate messages, runs and wickets per match over sliding event-time windows.

    A message that took longer than ``late_after`` to arrive counts only in ``late_messages``.
    """

    SCHEMA = build_schema(
        match_id=ID,
        window_start=TIMESTAMP,
        messages=ID,
        runs=ID,
        wickets=ID,
        late_messages=ID,
    )

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        length: str = "10 minutes",
        slide: str = "5 minutes",
        late_after: timedelta = timedelta(minutes=10),
    ) -> None:
        super().__init__(spark, location, self.SCHEMA)
        self.length = length
        self.slide = slide
        self.late_after = late_after

    def news(self, stream: DataFrame) -> DataFrame:
        is_late = _elapsed_micros("event_time", "received_at") > _to_micros(
            self.late_after
        )
        originals = stream.filter(is_first_entry()).select(
            "event_id",
            "event_time",
            "match_id",
            cricket.team_runs().alias("runs"),
            cricket.is_dismissal().alias("is_wicket"),
            is_late.alias("is_late"),
        )
        return deduplicate_messages(originals)

    def changes(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        is_on_time = ~F.col("is_late")
        return (
            batch_df.withColumn(
                "window", F.window("event_time", self.length, self.slide)
            )
            .groupBy("match_id", F.col("window.start").alias("window_start"))
            .agg(
                F.count_if(is_on_time).alias("messages"),
                total(F.when(is_on_time, F.col("runs"))).alias("runs"),
                F.count_if(is_on_time & F.col("is_wicket")).alias("wickets"),
                F.count_if("is_late").alias("late_messages"),
            )
        )

    def resolve(self, changes: DataFrame) -> DataFrame:
        return sum_by(changes, self.SCHEMA.names[:2], self.SCHEMA.names[2:])


class PlaySessions(IncrementalStreamJob):
    """Sessionize each match's messages; inactivity longer than ``gap`` ends a session.

    Messages in the same ``gap``-sized time bucket always share a session, so they are aggregated
    per bucket, then merged per day and finally per match. A late message can merge two sessions.
    """

    SCHEMA = build_schema(
        match_id=ID,
        session_start=TIMESTAMP,
        session_end=TIMESTAMP,
        messages=ID,
        runs=ID,
    )

    def __init__(
        self, spark: SparkSession, location: str, gap: timedelta = timedelta(minutes=5)
    ) -> None:
        super().__init__(spark, location, self.SCHEMA)
        self.gap = gap

    def news(self, stream: DataFrame) -> DataFrame:
        runs = cricket.team_runs().alias("runs")
        originals = stream.filter(is_first_entry()).select(
            "event_id", "event_time", "match_id", runs
        )
        return deduplicate_messages(originals)

    def changes(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        partial_sessions = batch_df.groupBy(
            "match_id", _time_bucket_start("event_time", self.gap)
        ).agg(
            F.min("event_time").alias("session_start"),
            F.max("event_time").alias("session_end"),
            F.count("*").alias("messages"),
            total("runs").alias("runs"),
        )
        day = _time_bucket_start("session_start", timedelta(days=1))
        return self._join_up(partial_sessions.withColumn("day", day), "match_id", "day")

    def resolve(self, changes: DataFrame) -> DataFrame:
        return self._join_up(changes, "match_id")

    def _join_up(self, partial_sessions: DataFrame, *keys: str) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy("session_start", "session_end")
        previous_end = F.max("session_end").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            partial_sessions.withColumn(
                "silence", _elapsed_micros(previous_end, "session_start")
            )
            .withColumn(
                "breaks",
                F.count_if(F.col("silence") > _to_micros(self.gap)).over(window),
            )
            .groupBy(*keys, "breaks")
            .agg(
                F.min("session_start").alias("session_start"),
                F.max("session_end").alias("session_end"),
                total("messages").alias("messages"),
                total("runs").alias("runs"),
            )
        )


class CorrectionPairs(IncrementalStreamJob):
    """Join each correction to its delivery's original messages from at most ``within`` earlier.

    Either side may arrive first. A pair is written in the batch where its second message arrives.
    """

    SCHEMA = build_schema(
        original_id=ID,
        correction_id=ID,
        match_id=ID,
        delay_seconds=ID,
        voided=FLAG,
        run_change=ID,
    )

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        within: timedelta = timedelta(minutes=30),
    ) -> None:
        super().__init__(spark, location, self.SCHEMA)
        self.within = within

    def news(self, stream: DataFrame) -> DataFrame:
        """Join on delivery key and time bucket to limit fan-out for often-corrected deliveries."""
        runs = F.when(F.col("voided"), 0).otherwise(cricket.team_runs()).alias("runs")
        timestamped = filter_not_null(stream, "event_time").select(
            "event_id", "event_time", *DELIVERY_KEY, "revision", "voided", runs
        )
        time_bucket = _time_bucket_start("event_time", self.within)
        originals = deduplicate_messages(
            timestamped.filter(F.col("revision") == 0)
        ).select(
            *DELIVERY_KEY,
            time_bucket.alias("slot"),
            F.col("event_id").alias("original_id"),
            F.col("event_time").alias("entered"),
            F.col("runs").alias("original_runs"),
        )
        corrections = deduplicate_messages(
            timestamped.filter(F.col("revision") > 0)
        ).withColumn(
            "slot",
            F.explode(F.array(time_bucket, time_bucket - _to_micros(self.within))),
        )
        delay_micros = _elapsed_micros("entered", "event_time")
        return (
            originals.join(corrections, [*DELIVERY_KEY, "slot"])
            .filter(delay_micros.between(0, _to_micros(self.within)))
            .select(
                "original_id",
                F.col("event_id").alias("correction_id"),
                "match_id",
                F.floor(delay_micros / 1_000_000).alias("delay_seconds"),
                "voided",
                (F.col("runs") - F.col("original_runs")).alias("run_change"),
            )
        )
