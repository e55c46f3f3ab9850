"""Queries that run each corpus operator on its full input table with production settings."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.llm.columns import normalize_whitespace, text_or_empty
from scorebook.llm.cross_entropy import score_documents
from scorebook.llm.embeddings import find_embedding_duplicates
from scorebook.llm.extraction import extract_main_text
from scorebook.llm.jaccard import find_near_duplicate_groups
from scorebook.llm.licenses import scan_licenses
from scorebook.llm.mixing import plan_mix, assign_cyclic_weights
from scorebook.llm.packing import pack_sequences
from scorebook.llm.quality import METRIC_COLUMNS, apply_quality_rules
from scorebook.llm.substrings import remove_repeated_passages
from scorebook.llm.urls import UrlRule, classify_urls, label_by_terms, train_url_model
from scorebook.operators.joins import broadcast_if_small, lookup_join
from scorebook.sources.tables import DataFolder, read_folder

SOURCE_WEIGHTS = (5, 2, 1)
URL_RULES = (
    UrlRule("allow", "com"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from the data directory without enforcing a schema."""
    return read_folder(spark, DataFolder(spark, data_dir).path(name))


def default_tokenizer() -> str:
    """Return the path of the byte-level tokenizer in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and checksum."""
    pieces = pack_sequences(
        read_table(spark, data_dir, "documents"), default_tokenizer()
    )
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether to keep it after boilerplate removal."""
    annotated_docs = apply_quality_rules(read_table(spark, data_dir, "documents"))
    return annotated_docs.select(
        "doc_id", *METRIC_COLUMNS, "base_failed", "kept", "n_removed_lines", "depleted"
    )


def cross_entropy_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents against those labelled high quality and not toxic; lower is more similar."""
    labels = read_table(spark, data_dir, "labels")
    target_labels = labels.filter(
        (F.col("quality") == 1) & ~F.col("toxic").eqNullSafe(1)
    )
    target_flags = target_labels.select(
        "doc_id", F.lit(True).alias("in_target")
    ).distinct()
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return score_documents(
        lookup_join(
            documents, broadcast_if_small(target_flags, labels.count()), "doc_id"
        )
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using ``URL_RULES``, falling back to the model."""
    urls = read_table(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(urls, train_url_model(label_by_terms(urls)), URL_RULES).drop(
        "url"
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links and duplicate group within its label, at cosine similarity 0.98."""
    return find_embedding_duplicates(read_table(spark, data_dir, "embeddings"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, without the surrounding boilerplate."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.select("page_id", "url", "text", "n_chars")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word windows and return each document's word counts and cleaned-text hash."""
    cleaned = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    digest = F.sha2(normalize_whitespace(text_or_empty()), 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word contribution to a corpus-sized mix, over up to three epochs."""
    documents = read_table(spark, data_dir, "documents")
    return plan_mix(documents, assign_cyclic_weights(documents, SOURCE_WEIGHTS)).drop(
        "key"
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses that each document names or quotes."""
    return scan_licenses(read_table(spark, data_dir, "documents")).documents


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at 80% Jaccard similarity over five-word shingles."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents")).drop(
        "text_key"
    )
