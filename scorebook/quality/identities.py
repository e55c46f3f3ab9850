"""Entity resolution for players registered under more than one id.

Two ids are probable duplicates if their latest records have the same birth date and their names,
reduced to letters and digits, are within an edit distance of two. Each distinct name and date is
matched once, and a date is never compared pairwise, so a common placeholder date is safe.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.functions.text import letters_and_digits
from scorebook.operators.entries import count_by
from scorebook.operators.graph import EDGE_COLUMNS, label_components
from scorebook.operators.joins import lookup_join
from scorebook.operators.rows import filter_not_null
from scorebook.operators.spelling import find_similar_texts
from scorebook.plans.registers import get_latest_players
from scorebook.workspace import materialize, materialize_and_measure

PAIRS_PER_TASK = 1_000_000


def _assign_name_ids(players: DataFrame) -> DataFrame:
    """Return players with a ``dob`` and ``name``, adding the lowest id sharing both as ``name_id``."""
    keys = ["dob", "name"]
    latest = get_latest_players(
        players, "dob", letters_and_digits("player_name").alias("name")
    )
    valid_players = filter_not_null(latest, "dob").filter(F.col("name") != "")
    name_ids = valid_players.groupBy(*keys).agg(F.min("player_id").alias("name_id"))
    return materialize(lookup_join(valid_players, name_ids, keys))


def _find_similar_names(player_names: DataFrame) -> DataFrame:
    names = player_names.filter(F.col("player_id") == F.col("name_id")).select(
        "name_id", "dob", "name"
    )
    return find_similar_texts(names.toDF("text_id", "block", "text"))


def duplicate_player_candidates(players: DataFrame) -> DataFrame:
    """Return all pairs of probable duplicate player ids for manual review.

    A common name expands few rows into very many pairs, which Spark cannot estimate. The join is
    therefore salted: the pair count for two names sets the number of salt buckets, then one side's
    ids are hashed into the buckets and the other side's are replicated to all of them.
    """
    player_names = _assign_name_ids(players)
    fuzzy_pairs = _find_similar_names(player_names)
    sizes = count_by(player_names, ["name_id"], "size")
    exact_pairs = (
        sizes.filter(F.col("size") > 1)
        .select("name_id", "name_id", F.lit(0))
        .toDF(*fuzzy_pairs.columns)
    )
    name_pairs = lookup_join(
        fuzzy_pairs.union(exact_pairs), sizes.toDF("id_a", "size_a"), "id_a"
    )
    name_pairs = lookup_join(name_pairs, sizes.toDF("id_b", "size_b"), "id_b")
    task_load = F.col("size_a") * F.col("size_b") / PAIRS_PER_TASK
    name_pairs, total_load = materialize_and_measure(
        name_pairs.withColumn("parts", F.ceil(task_load)), F.sum(task_load)
    )
    num_partitions = players.sparkSession.sparkContext.defaultParallelism + int(
        total_load
    )

    ids = player_names.select("name_id", "player_id", "dob")
    join_keys = ["id_a", "id_b", "part"]
    salted = lookup_join(
        ids.toDF("id_a", "one", "dob"), name_pairs, "id_a", "inner"
    ).withColumn("part", F.pmod(F.xxhash64("one"), "parts"))
    all_salts = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
    right_ids = lookup_join(
        ids.drop("dob").toDF("id_b", "other"), name_pairs, "id_b", "inner"
    )
    replicated = right_ids.repartition(num_partitions, "other").select(
        "id_a", "id_b", "other", all_salts
    )
    pairs = salted.repartition(num_partitions, *join_keys).join(
        replicated.repartition(num_partitions, *join_keys), join_keys
    )
    return pairs.filter(
        (F.col("id_a") != F.col("id_b")) | (F.col("one") < F.col("other"))
    ).select(
        F.least("one", "other").alias("player_a"),
        F.greatest("one", "other").alias("player_b"),
        "dob",
        "distance",
    )


def player_identities(players: DataFrame) -> DataFrame:
    """Map every registered player id to a canonical ``person_id`` for career aggregation.

    Each connected component of probable duplicates is one person, identified by its lowest id;
    ``ids`` is the component size. Exact matches link to a single representative, so the edge count
    stays linear, unlike the full list of pairs.
    """
    player_names = _assign_name_ids(players)
    exact_edges = player_names.filter(F.col("player_id") != F.col("name_id")).select(
        "name_id", "player_id"
    )
    edges = exact_edges.union(
        _find_similar_names(player_names).select("id_a", "id_b")
    ).toDF(*EDGE_COLUMNS)
    components = label_components(edges).withColumnRenamed("node", "player_id")
    player_ids = filter_not_null(players, "player_id").select("player_id").distinct()
    return player_ids.join(components, "player_id", "left").select(
        "player_id",
        F.coalesce("lowest", "player_id").alias("person_id"),
        F.coalesce("size", F.lit(1)).alias("ids"),
    )
