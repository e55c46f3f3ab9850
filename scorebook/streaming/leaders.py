"""Per-season leaderboard of run scorers, updated as deliveries arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from scorebook.functions.numbers import total
from scorebook.operators.ranking import top_n_per_group
from scorebook.operators.rows import filter_not_null
from scorebook.operators.totals import sum_by
from scorebook.plans.registers import with_player_name
from scorebook.plans.transforms import filter_legal_deliveries
from scorebook.schemas import ID, INT, TEXT, build_schema
from scorebook.sinks.versioned import VersionedTable
from scorebook.streaming.job import StreamJob
from scorebook.workspace import delete_checkpoints, materialize

_TOTALS_SCHEMA = build_schema(season=INT, player_id=ID, total_runs=ID)
_LEADERBOARD_SCHEMA = build_schema(
    season=INT, position=INT, player_id=ID, player_name=TEXT, total_runs=ID
)


def _sum_season_runs(runs: DataFrame) -> DataFrame:
    return sum_by(runs, ["season", "player_id"], ["total_runs"])


class SeasonRunLeaders(StreamJob):
    """Maintain each season's top ``places`` batters by runs, breaking ties by lowest player ID.

    Each batch appends its run totals per season and player, and re-ranks only the affected seasons.
    These are re-ranked in full, because a negative correction can promote a player who is not in
    the batch.
    """

    source = "ball_by_ball"

    def __init__(
        self, spark: SparkSession, location: str, players: DataFrame, places: int = 10
    ) -> None:
        super().__init__(spark, location)
        self.players = players
        self.places = places
        self.totals = VersionedTable(
            spark, f"{location}/totals", _TOTALS_SCHEMA, "season", _sum_season_runs
        )
        self.board = VersionedTable(
            spark, f"{location}/result", _LEADERBOARD_SCHEMA, "season"
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        deliveries = filter_not_null(
            filter_legal_deliveries(stream), "season", "striker"
        )
        runs = deliveries.select(
            "season", F.col("striker").alias("player_id"), "runs_scored"
        )
        return runs.writeStream.foreachBatch(self._apply)

    def _apply(self, runs: DataFrame, batch_id: int) -> None:
        if not self.totals.has_applied(batch_id):
            batch_totals = runs.groupBy("season", "player_id").agg(
                total("runs_scored").alias("total_runs")
            )
            self.totals.append(batch_totals, batch_id)
        if not self.board.has_applied(batch_id):
            seasons = self.totals.partitions_written_by(batch_id)
            order_by = [F.desc("total_runs"), "player_id"]
            leaders = materialize(
                top_n_per_group(
                    self.totals.read(seasons), ["season"], order_by, self.places
                )
            )
            players = self.players.join(leaders, "player_id", "left_semi")
            self.board.replace(with_player_name(leaders, players), batch_id, seasons)
            delete_checkpoints(leaders)
        self.totals.compact()

    def read(self) -> DataFrame:
        return self.board.read()
