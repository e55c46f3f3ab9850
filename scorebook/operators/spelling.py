"""Fuzzy string matching within a block, without an all-pairs comparison.

Two strings within edit distance two become equal after deleting up to two characters from each, and
the edits can be assumed to lie at their first and last mismatches. A string therefore only needs
deletions at its *branch points*: the positions where it diverges from another string in the block
after a common prefix or suffix. There are few of these regardless of string length. Only strings
that share a deletion variant become candidate pairs, which are then verified by edit distance.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.operators.entries import count_by
from scorebook.operators.joins import lookup_join
from scorebook.workspace import materialize

MAX_DISTANCE = 2
PAIRS_PER_PART = 1_000_000


def _get_divergence_bounds(texts: DataFrame) -> DataFrame:
    """Return the possible positions of each text's ``first`` and ``last`` mismatch with another."""
    both_directions = F.posexplode(F.array("text", F.reverse("text"))).alias(
        "direction", "reading"
    )
    is_forward = F.col("direction") == 0
    depth = F.col("depth")
    prefixes = (
        texts.select(
            "text_id", "block", F.length("text").alias("length"), both_directions
        )
        .withColumn("depth", F.explode(F.sequence(F.lit(0), "length")))
        .select(
            "text_id",
            F.xxhash64("block", "direction", F.left("reading", depth)).alias("stem"),
            F.xxhash64(F.substr("reading", depth + 1, F.lit(1))).alias("sequel"),
            F.when(is_forward, depth + 1).alias("first"),
            F.when(~is_forward, F.col("length") - depth).alias("last"),
        )
    )
    branch_flags = prefixes.groupBy("stem").agg(
        (F.min("sequel") != F.max("sequel")).alias("is_fork")
    )
    return (
        lookup_join(prefixes, branch_flags.filter("is_fork"), "stem", "left_semi")
        .groupBy("text_id")
        .agg(*(F.collect_list(bound).alias(bound) for bound in ("first", "last")))
    )


def _delete_char_at(text: Column, position: Column) -> Column:
    return F.when(position > 0, F.overlay(text, F.lit(""), position, 1)).otherwise(text)


def deletion_signatures(texts: DataFrame) -> DataFrame:
    """Return each ``text_id`` with one ``signature`` per deletion variant.

    Position 0 means no deletion. The two deletions may also be adjacent at the first branch point:
    when a repeating string is extended by two characters, the last mismatch appears to precede the
    first.
    """
    # Each character explodes into two rows, so even a small input benefits from all cores.
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = texts.repartition(num_partitions, "text_id")
    no_deletion = F.lit(0)
    first_pos = F.col("early")
    second_pos = F.col("late")
    variant = _delete_char_at(_delete_char_at(F.col("text"), second_pos), first_pos)
    return (
        texts.join(_get_divergence_bounds(texts), "text_id")
        .withColumn("early", F.explode(F.array_append("first", no_deletion)))
        .withColumn(
            "late",
            F.explode(F.array_union("last", F.array(no_deletion, first_pos + 1))),
        )
        .filter((second_pos == no_deletion) | (second_pos > first_pos))
        .select("text_id", F.xxhash64("block", variant).alias("signature"))
        .repartition("signature")
        .distinct()
    )


def generate_candidate_pairs(signatures: DataFrame) -> DataFrame:
    """Return each pair ``id_a`` < ``id_b`` once per ``signature`` that the two texts share.

    A frequent signature has few input rows but produces very many pairs, which Spark cannot
    predict. The self-join is therefore salted based on each signature's row count: one side is
    hashed into salt buckets and the other is replicated to every bucket.
    """
    size = F.col("size")
    join_keys = ["signature", "part"]
    signature_counts = count_by(signatures, ["signature"], "size").filter(size > 1)
    salt_counts = signature_counts.select(
        "signature", F.ceil(size * size / PAIRS_PER_PART).alias("parts")
    )
    shared_signatures = materialize(
        lookup_join(signatures, salt_counts, "signature", "inner")
    )
    num_partitions = int(
        signatures.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )

    def build_join_side(id_alias: str, salt: Column) -> DataFrame:
        df = shared_signatures.select(
            F.col("text_id").alias(id_alias), "signature", salt.alias("part")
        )
        return df.repartition(num_partitions, *join_keys)

    salted = build_join_side("id_a", F.pmod(F.xxhash64("text_id"), "parts"))
    replicated = build_join_side(
        "id_b", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    )
    return (
        salted.join(replicated, join_keys)
        .filter(F.col("id_a") < F.col("id_b"))
        .select("id_a", "id_b")
    )


def find_similar_texts(texts: DataFrame) -> DataFrame:
    """Return pairs ``id_a`` < ``id_b`` in the same block with an edit ``distance`` of at most two.

    ``texts`` must have a unique ``text_id`` for each distinct ``block`` and ``text``.
    """
    candidates = generate_candidate_pairs(deletion_signatures(texts))
    text_lookup = texts.select("text_id", "block", "text")
    distance = F.levenshtein("text_a", "text_b", MAX_DISTANCE)
    return (
        candidates.distinct()
        .join(text_lookup.toDF("id_a", "block_a", "text_a"), "id_a")
        .join(text_lookup.toDF("id_b", "block_b", "text_b"), "id_b")
        .filter(F.col("block_a") == F.col("block_b"))
        .select("id_a", "id_b", distance.alias("distance"))
        .filter(F.col("distance") >= 0)
    )
