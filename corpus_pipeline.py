"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. All but the last preserve the input
columns and recompute ``n_chars`` where the text has changed. See each operator for how it handles
nulls, empty text and duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.llm.columns import restore_columns, set_aside
from scorebook.llm.jaccard import drop_near_duplicates
from scorebook.llm.mixing import mix_sources, assign_cyclic_weights
from scorebook.llm.packing import pack_sequences
from scorebook.llm.quality import apply_quality_rules
from scorebook.llm.queries import SOURCE_WEIGHTS, default_tokenizer, read_table
from scorebook.llm.steps import checkpoint_to_storage
from scorebook.llm.substrings import remove_repeated_passages
from scorebook.workspace import delete_checkpoints


def _mask_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Mask passthrough columns so they cannot collide with an operator's output columns."""
    return set_aside(docs, "doc_id", "text", "source")


def _restore_document_columns(result: DataFrame, docs: DataFrame) -> DataFrame:
    overrides = (
        {"n_chars": F.length("text").cast("long")} if "n_chars" in docs.columns else {}
    )
    return restore_columns(result, docs, overrides)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate lines and drop short, repetitive or heavily stripped docs."""
    return _restore_document_columns(
        apply_quality_rules(_mask_passthrough_columns(docs)).filter("kept"), docs
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the lowest id in each group."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages of 35 words or more, and drop any document this leaves empty."""
    cleaned = remove_repeated_passages(_mask_passthrough_columns(docs))
    n_removed = F.col("n_removed")
    return _restore_document_columns(
        cleaned.filter((n_removed == 0) | (n_removed < F.col("n_words"))), docs
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight, and shuffle the documents."""
    weights = assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    return _restore_document_columns(
        mix_sources(_mask_passthrough_columns(docs), weights), docs
    )


def pack_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the mixed documents, in order, into sequences of at most 1,024 token ids."""
    return pack_sequences(docs, default_tokenizer())


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", keep_one_per_group),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_weights),
    ("packing", pack_for_training),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, checkpointing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        result = checkpoint_to_storage(stage(spark, docs, sf_dir))
        delete_checkpoints(docs)
        docs = result
    return docs
