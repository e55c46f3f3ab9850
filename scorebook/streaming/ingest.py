"""Streaming ingestion of deliveries from CSV lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from scorebook.functions.cricket import is_high_impact
from scorebook.functions.numbers import total
from scorebook.plans.transforms import filter_legal_deliveries
from scorebook.schemas import BALL_BY_BALL, FLAG, ID, TEXT, project_schema
from scorebook.sources.csv_lines import read_strict
from scorebook.sources.tables import read_folder
from scorebook.streaming.job import StreamJob

_OUTPUT_SCHEMA = project_schema(
    BALL_BY_BALL, *BALL_BY_BALL.names, line_id=ID, file_name=TEXT, high_impact=FLAG
)


class DeliveryIngest(StreamJob):
    """Appends each legal delivery in a stream of export lines to a Parquet table, exactly once.

    Spark's file sink logs the files of each committed micro-batch, and readers see only those.
    """

    source = "csv_lines"

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        parsed_df = read_strict(stream, "ball_by_ball", keep=["line_id", "file_name"])
        deliveries = filter_legal_deliveries(parsed_df).withColumn(
            "high_impact", is_high_impact()
        )
        return deliveries.writeStream.format("parquet").option(
            "path", f"{self.location}/table"
        )

    def read(self) -> DataFrame:
        return read_folder(self.spark, f"{self.location}/table", _OUTPUT_SCHEMA)


def file_summary(deliveries: DataFrame) -> DataFrame:
    """Aggregate ingested deliveries by source file."""
    return deliveries.groupBy("file_name").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("match_id").alias("match_count"),
        total("runs_scored").alias("total_runs"),
        F.count_if("high_impact").alias("high_impact_balls"),
    )
