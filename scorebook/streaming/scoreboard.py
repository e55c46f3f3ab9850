"""Streaming jobs that track live match state, handling corrected and voided deliveries."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorebook.functions import cricket
from scorebook.functions.numbers import total
from scorebook.models.innings import (
    chase_states,
    get_in_progress_chases,
    predict_chases,
    train_chase_model,
)
from scorebook.operators.entries import get_latest_records
from scorebook.operators.totals import sum_by
from scorebook.schemas import BALL_FEED, ID, INNINGS_KEY, OVER_KEY, project_schema
from scorebook.sinks import files
from scorebook.sinks.folders import overwrite_folder
from scorebook.sources.tables import read_folder
from scorebook.streaming.job import IncrementalStreamJob

# Number of balls in an over that share one state row; nearly all overs fit in a single bucket.
_BALLS_PER_BUCKET = 12
_BUCKET_KEY = [*OVER_KEY, "stretch"]
_MEASURES = ["deliveries", "runs", "wickets", "legal_balls"]
_BUCKET_SCHEMA = project_schema(
    BALL_FEED, *OVER_KEY, **dict.fromkeys(["stretch", *_MEASURES, "batch_id"], ID)
)


class MatchStateJob(IncrementalStreamJob):
    """Keep the latest message per delivery and upsert totals for the overs that a batch changes.

    Messages are ordered by revision, then event ID. Using a max aggregate means duplicates and late
    messages need no special handling, and high-volume matches are pre-aggregated before the shuffle.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, location: str) -> None:
        super().__init__(spark, location, _BUCKET_SCHEMA)

    def news(self, stream: DataFrame) -> DataFrame:
        measure_exprs = [
            F.lit(1),
            cricket.team_runs(),
            cricket.is_dismissal(),
            cricket.is_legal(),
        ]
        non_voided_measures = (
            F.when(~F.col("voided"), expr.cast("long")).alias(name)
            for name, expr in zip(_MEASURES, measure_exprs)
        )
        messages = stream.select(
            *OVER_KEY,
            F.floor(F.col("ball_id") / _BALLS_PER_BUCKET).alias("stretch"),
            F.pmod("ball_id", F.lit(_BALLS_PER_BUCKET)).alias("place"),
            F.struct("revision", "event_id", *non_voided_measures).alias("message"),
        )
        latest_messages = (
            F.max(F.when(F.col("place") == offset, F.col("message")))
            for offset in range(_BALLS_PER_BUCKET)
        )
        return messages.groupBy(*_BUCKET_KEY).agg(
            F.array(*latest_messages).alias("balls")
        )

    def changes(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        balls = batch_df.select(*_BUCKET_KEY, F.inline(F.array_compact("balls")))
        return sum_by(balls, _BUCKET_KEY, _MEASURES).withColumn(
            "batch_id", F.lit(batch_id)
        )

    def resolve(self, changes: DataFrame) -> DataFrame:
        return get_latest_records(
            changes, _BUCKET_KEY, ["batch_id"], [*_MEASURES, "batch_id"]
        )

    def overs(self) -> DataFrame:
        """Return ``runs``, ``wickets`` and ``legal_balls`` per over with a non-voided delivery."""
        non_empty_buckets = self.result.read().filter(F.col("deliveries") > 0)
        return non_empty_buckets.groupBy(*OVER_KEY).agg(
            *(total(name).alias(name) for name in _MEASURES)
        )


class LiveScoreboard(MatchStateJob):
    """Track the score, wickets and balls bowled for each innings."""

    def read(self) -> DataFrame:
        innings = self.overs().groupBy(*INNINGS_KEY)
        return innings.agg(
            total("runs").alias("score"),
            total("wickets").alias("wickets"),
            total("legal_balls").alias("legal_balls"),
            F.max("over_id").alias("last_over"),
        )


class LiveChaseOdds(MatchStateJob):
    """Predict the chasing side's win probability per over with a model trained on past matches.

    An over is included once it has six legal balls or a later over has started. A correction to any
    ball, including in the first innings, updates the odds for the whole chase. The feed also carries
    corrections for historical matches, which are excluded because they have already finished.
    """

    @classmethod
    def trained_on(cls, balls: DataFrame, location: str) -> "LiveChaseOdds":
        """Create the job, training a model on historical ``balls`` if ``location`` has none."""
        spark = balls.sparkSession
        model_dir = f"{location}/model"
        overwrite_folder(balls.select("match_id").distinct(), f"{location}/finished")
        if not files.get_latest_version(spark, model_dir):
            train_chase_model(chase_states(balls), model_dir)
        return cls(spark, location)

    def read(self) -> DataFrame:
        finished_matches = read_folder(self.spark, f"{self.location}/finished")
        overs = self.overs().join(finished_matches, "match_id", "left_anti")
        targets = (
            overs.filter(F.col("innings_no") == 1)
            .groupBy("match_id")
            .agg((total("runs") + 1).alias("target"), F.lit(1).alias("copies"))
        )
        has_later_over = F.col("over_id") < F.max("over_id").over(
            Window.partitionBy(*INNINGS_KEY)
        )
        is_complete = has_later_over | (F.col("legal_balls") >= cricket.BALLS_PER_OVER)
        states = get_in_progress_chases(
            overs.withColumn("is_over", is_complete).filter("is_over"), targets
        )
        return predict_chases(states, f"{self.location}/model").drop("copies")
