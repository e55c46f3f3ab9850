"""An exact Jaccard join of word shingles, by the size-aware method of Deng, Tao and Li (2018).

Two sets that match share at least a fixed number of the rarest shingles of each. Small sets find
each other by enumerating all subsets of that size. Large sets, for which there would be too many,
scan the inverted lists of single shingles and count their hits. The boundary between the two is
the size at which the estimated cost is lowest; it never changes the result.

Equal sets are joined once. To find groups, each list is first compared with its most typical
member alone, and a long list also with a random one, in case the typical one is a mere excerpt.
Only members that are still in different groups after that are paired, so a large group of near
copies costs about two comparisons per member.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.llm.columns import DOCUMENT_KEY, restore_columns, set_aside, text_key
from scorebook.llm.shingles import HASH_WRITE_OPTIONS, store_shingle_sets
from scorebook.llm.steps import checkpoint_to_storage
from scorebook.operators.graph import EDGE_COLUMNS, connected_components
from scorebook.operators.joins import lookup_join
from scorebook.workspace import delete_checkpoints

# A longer list costs no more per entry than one of this length, as its centre settles most of it.
_SHORT_POSTING_LIST_SIZE = 8
# Beyond this length, a second centre costs little beside the pairs that it may save.
_LONG_POSTING_LIST_SIZE = 64


@dataclass(frozen=True)
class JaccardJoin:
    """Link texts whose sets of ``shingle_words``-word shingles agree in ``percent`` or more.

    Sets below the ``boundary`` size enumerate subsets of ``subset_size``; None picks it by cost.
    """

    percent: int = 80
    shingle_words: int = 5
    subset_size: int = 2
    boundary: int | None = None

    def __post_init__(self):
        if not 0 < self.percent <= 100 or min(self.shingle_words, self.subset_size) < 1:
            raise ValueError(
                "The percentage must lie in 1 to 100, and both sizes be positive"
            )

    @property
    def overlap(self) -> int:
        """The subset size, lowered to the fewest shingles that two unequal matching sets share."""
        return min(
            self.subset_size, math.ceil(self.percent / max(100 - self.percent, 1))
        )

    def prefix(self) -> Column:
        """The rarest shared shingles of a set, among which any match has ``overlap`` of its own."""
        needed = F.ceil(F.col("size") * self.percent / 100)
        return F.slice(
            "shared", 1, (F.size("shared") - needed + self.overlap).cast("int")
        )

    def is_enough(self, common: Column, size: Column, other_size: Column) -> Column:
        """Whether sets of these sizes match if they have so many shingles in ``common``."""
        return 100 * common >= self.percent * (size + other_size - common)


def choose_size_boundary(sets: DataFrame, join: JaccardJoin) -> int:
    """The power of two below which enumerating subsets costs least, from under 64 size classes."""
    length = F.size(join.prefix()).cast("double")
    subsets = math.prod((length - step) / (step + 1) for step in range(join.overlap))
    scanned = length * F.least(F.exp("typicality"), F.lit(_SHORT_POSTING_LIST_SIZE))
    classes = sets.groupBy(F.floor(F.log2("size"))).agg(F.sum(subsets - scanned))
    options, extra_cost = [(0.0, 0)], 0.0
    for power, difference in sorted(classes.collect()):
        extra_cost += difference
        options.append((extra_cost, 2 ** (power + 1)))
    return min(options)[1]


def _build_postings(sets: DataFrame, join: JaccardJoin) -> DataFrame:
    """Each set as a ``member`` of the list of each ``signature``: a subset or a single shingle.

    A member's ``reach`` is the most that it can share with a set that it first meets here. Its
    ``hits`` are what this meeting counts for; a small set in a shingle's list only waits for large
    ones to scan it, and has none.
    """
    boundary = (
        choose_size_boundary(sets, join) if join.boundary is None else join.boundary
    )
    size = F.col("size")
    is_small = F.col("size") < boundary
    singles = sets.select(
        "typicality",
        "set_id",
        "size",
        F.size("shared").alias("n"),
        join.prefix().alias("prefix"),
    ).select("*", F.posexplode("prefix").alias("at", "signature"))

    subsets = singles.filter(is_small).withColumn("signature", F.xxhash64("signature"))
    for _ in range(join.overlap - 1):
        later = F.posexplode(F.slice("prefix", F.col("at") + 2, F.size("prefix")))
        subsets = (
            subsets.select("*", later.alias("skip", "next"))
            .withColumn("at", F.col("at") + F.col("skip") + 1)
            .withColumn("signature", F.xxhash64("signature", "next"))
            .drop("skip", "next")
        )

    def members(rows: DataFrame, hits: Column) -> DataFrame:
        reach = F.least(F.col("n"), F.col("n") - F.col("at") + join.overlap - 1).alias(
            "reach"
        )
        member = F.struct("typicality", "set_id", "size", reach, hits.alias("hits"))
        return rows.select("signature", member.alias("member"))

    may_match_large = singles.filter(100 * size >= join.percent * boundary)
    return members(subsets, F.lit(join.overlap)).union(
        members(may_match_large, (~is_small).cast("int"))
    )


def _may_match(join: JaccardJoin, one: Column, other: Column) -> Column:
    """The length and positional filters for two members of a list."""
    is_scanned = F.greatest(one.hits, other.hits) > 0
    return is_scanned & join.is_enough(
        F.least(one.reach, other.reach), one["size"], other["size"]
    )


def _find_candidate_pairs(meetings: DataFrame, join: JaccardJoin) -> DataFrame:
    """Pairs of a ``member`` and an ``other`` member of the same list that meet often enough."""
    one, other = F.col("member"), F.col("other")
    return (
        meetings.filter(_may_match(join, one, other))
        .groupBy(
            F.least(one.set_id, other.set_id), F.greatest(one.set_id, other.set_id)
        )
        .agg(F.sum(F.greatest(one.hits, other.hits)).alias("hits"))
        .filter(F.col("hits") >= join.overlap)
        .drop("hits")
        .toDF(*EDGE_COLUMNS)
    )


def _verified(pairs: DataFrame, sets: DataFrame, join: JaccardJoin) -> DataFrame:
    """The pairs that match, with their ``similarity``."""
    for end in EDGE_COLUMNS:
        named = sets.select("set_id", "size", "shared").toDF(
            end, f"{end}_size", f"{end}_shared"
        )
        pairs = lookup_join(pairs, named, end, "inner")
    sizes = F.col("source_size"), F.col("target_size")
    # As a generator the intersection is computed once, not again for the filter.
    common = F.explode(
        F.array(F.size(F.array_intersect("source_shared", "target_shared")))
    )
    measured = pairs.select(*EDGE_COLUMNS, *sizes, common.alias("common"))
    common = F.col("common").cast("long")
    similarity = (common / (sizes[0] + sizes[1] - common)).alias("similarity")
    return checkpoint_to_storage(
        measured.filter(join.is_enough(common, *sizes)).select(
            *EDGE_COLUMNS, similarity
        )
    )


def _store_distinct_sets(described: DataFrame) -> DataFrame:
    sets = described.filter(F.size("shared") > 0).drop(*DOCUMENT_KEY)
    return checkpoint_to_storage(sets.dropDuplicates(["set_id"]), HASH_WRITE_OPTIONS)


def _assign_set_ids(described: DataFrame) -> DataFrame:
    """Each row with its ``set_id``. A row without shingles gets one of its own."""
    set_id = F.when(F.col("size") > 0, F.col("set_id")).otherwise(
        F.xxhash64(*DOCUMENT_KEY)
    )
    size = F.col("size").alias("n_shingles")
    return described.select(*DOCUMENT_KEY, size, set_id.alias("set_id"))


def _with_group(
    rows: DataFrame, groups: DataFrame, set_id: str, name: str
) -> DataFrame:
    """Add the group of the set ``set_id`` as ``name``. A set without links is its own."""
    found = lookup_join(
        rows.withColumn("node", F.col(set_id)), groups.toDF("node", name), "node"
    )
    return found.withColumn(name, F.coalesce(name, "node")).drop("node")


def _build_group_probes(crowded: DataFrame, join: JaccardJoin) -> DataFrame:
    """Each member ``outside`` the centre's group, with every ``other_group`` that it may match.

    A group's part of a list is tried as one, by the best case of its members. So the members of a
    group never meet each other, nor those of a group that the filters rule out as a whole.
    """
    member = F.col("member")
    best_case = F.struct(
        F.min(member["size"]).alias("size"),
        F.max(member.reach).alias("reach"),
        F.max(member.hits).alias("hits"),
    )
    groups = crowded.groupBy("signature", "group", "outside").agg(best_case)
    groups = groups.toDF("signature", "other_group", "other_outside", "best_case")
    across = ~F.col("other_outside") | (F.col("group") < F.col("other_group"))
    probes = lookup_join(crowded.filter("outside"), groups, "signature", "inner")
    return probes.filter(across & _may_match(join, member, F.col("best_case")))


def _find_set_components(sets: DataFrame, join: JaccardJoin) -> DataFrame:
    """Each linked set as a ``node`` with its ``group``, without listing the links inside groups."""
    member, centre = F.col("member"), F.col("centre")
    postings = _build_postings(sets, join)
    # A set's id is a hash, so the lowest is a random choice on which the lists of a group agree.
    second = F.when(
        F.count("*") > _LONG_POSTING_LIST_SIZE, F.min_by(member, member.set_id)
    )
    centres = postings.groupBy("signature").agg(
        F.max(member).alias("centre"), second.alias("second"), F.count("*").alias("n")
    )
    around = lookup_join(postings, centres.filter(F.col("n") > 1), "signature", "inner")
    around = checkpoint_to_storage(around.filter(member.set_id != centre.set_id))
    spokes = (
        around.select("member", F.explode(F.array("centre", "second")).alias("centre"))
        .filter((member.set_id != centre.set_id) & _may_match(join, member, centre))
        .select(member.set_id, centre.set_id)
    )
    links = _verified(spokes.toDF(*EDGE_COLUMNS).distinct(), sets, join)
    groups = checkpoint_to_storage(connected_components(links))

    # A missing link joins two members of a list, at least one of them outside the centre's group.
    crowded = _with_group(
        around.filter(F.col("n") > 2), groups, "member.set_id", "group"
    )
    crowded = _with_group(crowded, groups, "centre.set_id", "centre_group")
    is_outside = (F.col("group") != F.col("centre_group")).alias("outside")
    crowded = checkpoint_to_storage(
        crowded.select("signature", "member", "group", is_outside)
    )
    delete_checkpoints(around)
    lists = crowded.drop("outside").toDF("signature", "other", "other_group")
    probes = _build_group_probes(crowded, join)
    pairs = checkpoint_to_storage(
        _find_candidate_pairs(
            lookup_join(probes, lists, ["signature", "other_group"], "inner"), join
        )
    )
    delete_checkpoints(crowded)
    if pairs.isEmpty() or (missing := _verified(pairs, sets, join)).isEmpty():
        return groups
    return connected_components(missing.select(*EDGE_COLUMNS).union(groups))


def find_similar_sets(
    documents: DataFrame, join: JaccardJoin = JaccardJoin()
) -> tuple[DataFrame, DataFrame]:
    """The whole join: all links between distinct sets, and the documents that have each set.

    Links have ``source``, ``target`` and ``similarity``. Members have ``doc_id``, ``text_key``,
    ``n_shingles`` and ``set_id``. The links among near copies grow with the square of their number;
    :func:`near_duplicate_groups` does without them.
    """
    described = store_shingle_sets(documents, join.shingle_words, join.percent)
    sets = _store_distinct_sets(described)
    postings = _build_postings(sets, join)
    once = F.col("member.set_id") < F.col("other.set_id")
    meetings = lookup_join(
        postings, postings.toDF("signature", "other"), "signature", "inner"
    )
    pairs = _find_candidate_pairs(meetings.filter(once), join)
    return _verified(pairs, sets, join), _assign_set_ids(described)


def find_near_duplicate_groups(
    documents: DataFrame, join: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Every row of ``doc_id`` and ``text`` with the lowest id that links lead to.

    The result has ``doc_id``, ``n_shingles``, ``component_id``, ``group_size``, ``kept`` (the row
    stands for its group) and ``text_key``. A to Z count as a to z. A text with fewer words than a
    shingle is one shingle; a null text or one without words has none and links with nothing. Rows
    with the same id are grouped by their own texts. A null id comes last, so it names only a group
    that has no other. Other columns are ignored.
    """
    described = store_shingle_sets(documents, join.shingle_words, join.percent)
    sets = _store_distinct_sets(described)
    members = checkpoint_to_storage(_assign_set_ids(described))
    delete_checkpoints(described)
    grouped = checkpoint_to_storage(
        _with_group(members, _find_set_components(sets, join), "set_id", "group")
    )
    delete_checkpoints(sets, members)
    rank = F.struct(F.col("doc_id").isNull().alias("unnamed"), *DOCUMENT_KEY)
    firsts = grouped.groupBy("group").agg(
        F.min(rank).alias("first"), F.count("*").alias("group_size")
    )
    return lookup_join(grouped, firsts, "group").select(
        "doc_id",
        "n_shingles",
        F.col("first.doc_id").alias("component_id"),
        "group_size",
        (rank == F.col("first")).alias("kept"),
        "text_key",
    )


def drop_near_duplicates(
    documents: DataFrame, join: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """One row of each of the :func:`near_duplicate_groups`, with all its columns as they were."""
    key = F.struct(F.col("doc_id").cast("long").alias("doc_id"), text_key()).alias(
        "key"
    )
    kept = (
        find_near_duplicate_groups(documents, join)
        .filter("kept")
        .select(F.struct(*DOCUMENT_KEY))
    )
    # Repeated rows are merged before the shuffle, which then serves the join as well.
    rows = (
        set_aside(documents, "doc_id", "text").select("*", key).dropDuplicates(["key"])
    )
    return restore_columns(
        rows.join(kept.toDF("key").distinct(), "key", "left_semi"), documents, {}
    )
