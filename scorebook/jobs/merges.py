"""Merge-on-read tables that upsert new exports and corrections.

Each load is atomic and applied only once. Loads append their rows without modifying existing
files.
"""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scorebook.functions import cricket
from scorebook.functions.numbers import total
from scorebook.operators.entries import get_latest_records
from scorebook.operators.joins import broadcast_if_small, lookup_join
from scorebook.operators.rows import filter_not_null
from scorebook.operators.spreading import spread
from scorebook.plans.registers import get_latest_players
from scorebook.schemas import (
    BALL_BY_BALL,
    BALL_FEED,
    DELIVERY_KEY,
    ID,
    PLAYER,
    TEXT,
    project_schema,
)
from scorebook.sinks.folders import overwrite_folder
from scorebook.sinks.versioned import VersionedTable, id_partition_sql
from scorebook.workspace import delete_checkpoints, materialize


class KeyedHistory:
    """A table where each load replaces all existing rows for the ``key`` values it contains."""

    def __init__(
        self, spark: SparkSession, location: str, schema: StructType, key: str
    ) -> None:
        self.key = key
        table_schema = project_schema(schema, *schema.names, issue=ID)
        self.table = VersionedTable(
            spark, location, table_schema, id_partition_sql(key), self._latest_issues
        )

    def _latest_issues(self, df: DataFrame) -> DataFrame:
        """Keep the rows of the latest version (``issue``) of each key.

        Seed rows have a null ``issue``, so the scan for later versions skips their files. Updated
        keys are counted first so they can be broadcast, or Spark would shuffle the whole history.
        """
        latest = (
            filter_not_null(df, "issue")
            .groupBy(self.key)
            .agg(F.max("issue").alias("latest"))
        )
        latest = broadcast_if_small(latest, latest.count())
        return lookup_join(df, latest, self.key).filter(
            F.col("issue").eqNullSafe(F.col("latest"))
        )

    def seed(self, df: DataFrame) -> None:
        """Initialize the table from ``df`` if it does not exist."""
        if not self.table.exists():
            self.table.seed(df.withColumn("issue", F.lit(None)), self.key, df.count())

    def replaced_by(self, incoming: DataFrame) -> DataFrame:
        """Return the current rows whose key appears in ``incoming``."""
        keys = incoming.select(self.key).distinct()
        existing = self.table.read(self.table.partitions_of(keys)).drop("issue")
        return lookup_join(existing, keys, self.key, "left_semi")

    def replace_keys(self, incoming: DataFrame, load_id: str) -> None:
        """Append ``incoming`` as the latest version of its keys, which must be non-null."""
        self.table.append(
            incoming.withColumn("issue", F.lit(self.table.version())), load_id
        )
        self.table.compact()

    def read(self) -> DataFrame:
        """Return the current rows."""
        return self.table.read().drop("issue")


class PlayerRegistry(KeyedHistory):
    """Player dimension with one row per player. ``action`` records that player's last merge result."""

    DETAILS = ["player_name", "dob", "batting_hand", "bowling_skill", "country_name"]

    def __init__(self, spark: SparkSession, location: str) -> None:
        schema = project_schema(PLAYER, "player_id", *self.DETAILS, action=TEXT)
        super().__init__(spark, location, schema, "player_id")

    def seed(self, df: DataFrame) -> None:
        """Initialize the table from each player's latest record if it does not exist."""
        super().seed(
            get_latest_players(df, *self.DETAILS).withColumn(
                "action", F.lit("unchanged")
            )
        )

    def merge(self, incoming: DataFrame, load_id: str) -> None:
        """Upsert each player's latest row by ``line_id``. Nulls never overwrite existing values."""
        if self.table.has_applied(load_id):
            return
        updates = materialize(
            get_latest_records(incoming, ["player_id"], ["line_id"], self.DETAILS)
        )
        values = {
            name: F.coalesce(f"new.{name}", f"old.{name}") for name in self.DETAILS
        }
        changed = reduce(
            or_, (~v.eqNullSafe(F.col(f"old.{name}")) for name, v in values.items())
        )
        action = (
            F.when(F.col("old.action").isNull(), "inserted")
            .when(changed, "updated")
            .otherwise("unchanged")
        )
        merged = (
            updates.alias("new")
            .join(self.replaced_by(updates).alias("old"), "player_id", "left")
            .select(
                "player_id",
                *(value.alias(name) for name, value in values.items()),
                action.alias("action"),
            )
        )
        self.replace_keys(merged, load_id)
        delete_checkpoints(updates)


class DeliveryHistory(KeyedHistory):
    """The full delivery history, updated by exports that add or replace whole matches."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        schema = project_schema(BALL_BY_BALL, *BALL_BY_BALL.names, origin=TEXT)
        super().__init__(spark, f"{location}/history", schema, "match_id")
        self.location = location

    def seed(self, df: DataFrame) -> None:
        super().seed(df.withColumn("origin", F.lit("kept")))

    def replace_matches(self, incoming: DataFrame, load_id: str) -> None:
        """Replace the existing rows of each match in ``incoming``, and add any new matches.

        Rows with a null ``match_id`` are quarantined under ``set_aside/LOAD_ID``. Each load is
        applied only once.
        """
        if self.table.has_applied(load_id):
            return
        incoming = materialize(incoming)
        null_key_df = incoming.filter(F.col("match_id").isNull())
        overwrite_folder(null_key_df, f"{self.location}/set_aside/{load_id}")

        valid_df = filter_not_null(incoming, "match_id")
        existing = self.replaced_by(valid_df).select(
            "match_id", F.lit("replaced").alias("origin")
        )
        upserts = lookup_join(valid_df, existing.distinct(), "match_id").fillna(
            {"origin": "added"}
        )
        self.replace_keys(upserts, load_id)
        delete_checkpoints(incoming)

    def match_summary(self) -> DataFrame:
        """Return each match's ``origin``, row count and total runs including extras."""
        return (
            self.read()
            .groupBy("match_id", "origin")
            .agg(
                F.count("*").alias("row_count"),
                total(cricket.team_runs()).alias("total_runs"),
            )
        )


class CorrectedDeliveries:
    """Deliveries merged with scorer change events, limited to the columns they share.

    Rows written by an event keep its revision and id, and voided deliveries remain as tombstones.
    An older event that arrives in a later merge therefore has no effect.
    """

    VALUES = [
        n for n in BALL_FEED.names if n in BALL_BY_BALL.names and n not in DELIVERY_KEY
    ]
    MESSAGE_ORDER = ["revision", "event_id"]

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.columns = [*DELIVERY_KEY, *self.VALUES, *self.MESSAGE_ORDER, "voided"]
        schema = project_schema(BALL_FEED, *self.columns, origin=TEXT)
        self.table = VersionedTable(
            spark, location, schema, id_partition_sql("match_id"), self._corrected
        )

    def seed(self, balls: DataFrame) -> None:
        """Initialize the table from ``balls`` if it does not exist."""
        null_event_cols = dict.fromkeys(self.MESSAGE_ORDER, F.lit(None))
        seed_df = balls.withColumns(
            {**null_event_cols, "voided": F.lit(False), "origin": F.lit("kept")}
        )
        self.table.seed(seed_df, "match_id", balls.count())

    def merge(self, events: DataFrame, load_id: str) -> None:
        """Upsert or delete each delivery from its latest event, by revision and then event id."""
        if not self.table.has_applied(load_id):
            changes = self._deciding(events).withColumn("origin", F.lit("inserted"))
            self.table.append(changes, load_id)
            self.table.compact()

    def _deciding(self, events: DataFrame) -> DataFrame:
        non_key_cols = [name for name in self.columns if name not in DELIVERY_KEY]
        return get_latest_records(
            events, DELIVERY_KEY, self.MESSAGE_ORDER, non_key_cols
        )

    def _corrected(self, df: DataFrame) -> DataFrame:
        """Apply the latest events. Only events are sorted; deliveries hash join on the event keys."""
        original = df.filter(F.col("event_id").isNull())
        events = filter_not_null(df, "event_id")
        latest_events = self._deciding(spread(events, events.count(), *DELIVERY_KEY))
        event_keys = events.select(*DELIVERY_KEY).hint("shuffle_hash")
        seed_keys = df.filter(F.col("origin") != "inserted").select(*DELIVERY_KEY)
        updated_keys = lookup_join(
            seed_keys, event_keys, DELIVERY_KEY, "left_semi"
        ).distinct()
        changes = latest_events.join(
            updated_keys.withColumn("origin", F.lit("updated")), DELIVERY_KEY, "left"
        ).fillna({"origin": "inserted"})

        return lookup_join(original, event_keys, DELIVERY_KEY, "left_anti").unionByName(
            changes
        )

    def read(self) -> DataFrame:
        """Return non-voided deliveries, with ``origin`` as ``kept``, ``updated`` or ``inserted``."""
        active = self.table.read().filter(~F.col("voided"))
        return active.select(*DELIVERY_KEY, *self.VALUES, "origin")
