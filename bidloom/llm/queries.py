"""Predefined corpus queries, each taking a Spark session and a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidloom.llm.bpe import encode_texts
from bidloom.llm.curriculum import plan_mix, assign_schedules_round_robin
from bidloom.llm.documents import WHITESPACE_PATTERN, in_fold, word_count
from bidloom.llm.fuzzy_lines import remove_similar_lines
from bidloom.llm.graph_search import build_graph_index, search_graph_index
from bidloom.llm.jaccard import JaccardJoinConfig, find_similar_groups
from bidloom.llm.language_model import score_language
from bidloom.llm.quality import fit_quality_model, score_quality
from bidloom.llm.recipe import (
    MAX_EPOCHS,
    MIX_BUDGET,
    SOURCE_SCHEDULES,
    held_out_for_quality,
    load_corpus_table,
    standard_vocabulary,
)
from bidloom.llm.scratch import stored
from bidloom.llm.substrings import remove_repeated_passages
from bidloom.llm.threshold_search import exact_top_k


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 approximate nearest neighbours of each embedding whose id is divisible by 20."""
    embeddings = load_corpus_table(spark, data_dir, "embeddings")
    index = build_graph_index(embeddings)
    neighbours = search_graph_index(index, embeddings.filter("vec_id % 20 = 0"), k=20)
    return neighbours.orderBy("query_id", "rank")


def top_scoring_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top 10 matches for each embedding whose id is divisible by 100."""
    embeddings = load_corpus_table(spark, data_dir, "embeddings")
    matches = exact_top_k(
        embeddings, embeddings.filter("vec_id % 100 = 0"), k=10, scale=1024
    )
    return matches.orderBy("query_id", "rank")


def texts_without_similar_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text with duplicates and near-duplicates of earlier lines removed."""
    return remove_similar_lines(_load_texts(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out third of labels."""
    texts = _load_texts(spark, data_dir)
    labels = load_corpus_table(spark, data_dir, "labels")
    model = fit_quality_model(texts, labels.filter(~held_out_for_quality()))
    held_out = held_out_for_quality().alias("held_out")
    return score_quality(texts, model).select("doc_id", held_out, "score", "predicted")


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standard mix's per-document sampling plan, ordered by first training position."""
    documents = load_corpus_table(spark, data_dir, "documents")
    sizes = documents.select(
        "doc_id", "source", word_count(F.col("text")).alias("size")
    )
    sizes = stored(sizes, "sizes")
    schedules = assign_schedules_round_robin(sizes, SOURCE_SCHEDULES)
    plan = plan_mix(sizes, schedules, MIX_BUDGET, MAX_EPOCHS, size=F.col("size"))
    plan = plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "positions"
    )
    return plan.orderBy(F.get("positions", 0).asc_nulls_last(), "doc_id")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose word trigrams have a Jaccard similarity of at least 0.9."""
    return find_similar_groups(
        _load_texts(spark, data_dir), JaccardJoinConfig(n=3, threshold=0.9)
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's token count and SHA-256 digests of its token ids and decoded text."""
    encoded = encode_texts(
        _load_texts(spark, data_dir),
        standard_vocabulary(),
        as_bytes=True,
        round_trip=True,
    )
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each text's log probability, holding one of seven folds out of training."""
    return score_language(
        _load_texts(spark, data_dir), in_fold(F.col("doc_id"), fold=2, folds=7)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each text's passages of 20+ words that occur earlier, and hash the remaining text."""
    cleaned = remove_repeated_passages(_load_texts(spark, data_dir), window=20)
    irregular_whitespace = rf"{WHITESPACE_PATTERN}{{2,}}|[\x09-\x0D]"
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), irregular_whitespace, " ")
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
        "spans",
    )


def _load_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
