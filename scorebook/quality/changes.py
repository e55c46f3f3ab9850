"""Change detection for reference table revisions and incoming delivery exports."""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.functions import cricket
from scorebook.functions.numbers import total
from scorebook.functions.text import normalize_text
from scorebook.operators.entries import count_by
from scorebook.operators.joins import lookup_join
from scorebook.operators.rows import union_with_label, filter_not_null
from scorebook.operators.sequences import with_previous_rows
from scorebook.quality.repairs import normalize_dismissal_type, infer_dismissal_flags
from scorebook.schemas import BALL_BY_BALL, DATE, DELIVERY_KEY, TEXT
from scorebook.session import run_concurrently
from scorebook.workspace import materialize

# Reference table -> (natural key, surrogate key that orders the versions of a record).
REGISTER_KEYS = {
    "match_info": (["match_id"], "match_sk"),
    "player": (["player_id"], "player_sk"),
    "player_match": (["match_id", "player_id"], "player_match_sk"),
    "team": (["team_id"], "team_sk"),
}

_VALUE_FIELDS = [field for field in BALL_BY_BALL if field.name not in DELIVERY_KEY]
_DATE_COLUMNS = [field.name for field in _VALUE_FIELDS if field.dataType == DATE]


def revised_values(rows: DataFrame, keys: Sequence[str], surrogate: str) -> DataFrame:
    """Return one row per column that changed between consecutive versions of a record.

    ``entry_key`` is the slash-separated natural key. Duplicate keys are detected using only the
    key columns, and a heavily skewed key is still distributed across tasks.
    """
    value_columns = [name for name in rows.columns if name not in (*keys, surrogate)]
    duplicate_keys = materialize(
        count_by(rows, keys, "entries").filter(F.col("entries") > 1)
    )
    values = F.array(*(F.col(name).cast("string") for name in value_columns)).alias(
        "values"
    )
    versions = lookup_join(rows, duplicate_keys, keys, "left_semi").select(
        *keys, surrogate, values
    )
    previous = F.get("previous", 0)
    value_pairs = F.inline(
        F.arrays_zip(F.lit(value_columns), previous["values"].alias("old"), "values")
    )
    return (
        with_previous_rows(versions, keys, [surrogate], [surrogate, "values"])
        .select(
            F.concat_ws("/", *keys).alias("entry_key"),
            previous[surrogate].alias("entry_sk"),
            F.col(surrogate).alias("next_sk"),
            value_pairs.alias("column_name", "old_value", "new_value"),
        )
        .filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
    )


def register_revisions(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union :func:`revised_values` for all four reference tables, labeled by ``table_name``."""
    tasks = {
        name: partial(revised_values, tables[name], keys, surrogate)
        for name, (keys, surrogate) in REGISTER_KEYS.items()
    }
    return union_with_label(
        run_concurrently(tables["team"].sparkSession, tasks), "table_name"
    )


def _null_safe_hash(values: Iterable[Column]) -> Column:
    """Hash the values together with their null indicators, since ``xxhash64`` skips nulls."""
    return F.xxhash64(*(part for value in values for part in (value.isNull(), value)))


def _hash_delivery_rows(balls: DataFrame) -> DataFrame:
    """Return each row's delivery key, runs and dates, plus a raw and a normalized hash.

    ``written`` hashes all raw non-key values. ``meant`` is stable across export formats: it ignores
    case and surrounding spaces, infers missing flags from the dismissal type, and excludes dates.
    """
    normalized = {
        field.name: (
            normalize_text(field.name) if field.dataType == TEXT else F.col(field.name)
        )
        for field in _VALUE_FIELDS
        if field.name not in _DATE_COLUMNS
    }
    normalized |= {"out_type": F.col("kind"), **infer_dismissal_flags(F.col("kind"))}
    return balls.withColumn("kind", normalize_dismissal_type()).select(
        *DELIVERY_KEY,
        *_DATE_COLUMNS,
        cricket.team_runs().alias("runs"),
        _null_safe_hash(F.col(field.name) for field in _VALUE_FIELDS).alias("written"),
        _null_safe_hash(normalized.values()).alias("meant"),
    )


def export_change_preview(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Count the deliveries a load would add, remove, change or leave unchanged, per incoming match.

    Reloading a match overwrites it entirely, so a truncated file would silently drop deliveries.
    All columns are compared. A delivery is ``reformatted``, not ``changed``, if it differs only in
    text formatting, in flags implied by its dismissal type, or in dates missing from the stored
    rows. Rows with an incomplete delivery key count as one delivery per distinct partial key.
    """
    incoming = materialize(_hash_delivery_rows(filter_not_null(incoming, "match_id")))
    incoming_match_ids = materialize(incoming.select("match_id").distinct())
    stored = _hash_delivery_rows(
        lookup_join(stored, incoming_match_ids, "match_id", "left_semi")
    )
    combined = union_with_label({"old": stored, "new": incoming}, "side")

    in_stored = F.col("was_there")
    in_incoming = F.col("stays")
    source_flags = {
        "was_there": F.col("side") == "old",
        "stays": F.col("side") == "new",
    }
    source_aggs = [F.bool_or(name).alias(name) for name in source_flags]
    run_change = total("run_change").alias("run_change")
    by_raw_hash = (
        combined.withColumns(source_flags)
        .withColumn(
            "run_change", F.when(in_incoming, F.col("runs")).otherwise(-F.col("runs"))
        )
        .groupBy(*DELIVERY_KEY, "meant", "written", *_DATE_COLUMNS)
        .agg(*source_aggs, run_change)
    )
    is_equivalent = F.bool_or(in_stored) & F.bool_or(in_incoming)
    for date in map(F.col, _DATE_COLUMNS):
        for agg_func in (F.min, F.max):
            old = agg_func(F.when(in_stored, date))
            new = agg_func(F.when(in_incoming, date))
            is_equivalent &= old.isNull() | old.eqNullSafe(new)
    by_normalized_hash = by_raw_hash.groupBy(*DELIVERY_KEY, "meant").agg(
        is_equivalent.alias("means_same"),
        F.bool_and(in_stored & in_incoming).alias("is_same"),
        *source_aggs,
        run_change,
    )
    by_delivery = by_normalized_hash.groupBy(*DELIVERY_KEY).agg(
        *(F.bool_and(name).alias(name) for name in ("means_same", "is_same")),
        *source_aggs,
        run_change,
    )
    return by_delivery.groupBy("match_id").agg(
        F.bool_or(in_stored).alias("reissued"),
        F.count_if(~in_stored).alias("added"),
        F.count_if(~in_incoming).alias("removed"),
        F.count_if(in_stored & in_incoming & ~F.col("means_same")).alias("changed"),
        F.count_if(F.col("means_same") & ~F.col("is_same")).alias("reformatted"),
        F.count_if("is_same").alias("unchanged"),
        run_change,
    )
