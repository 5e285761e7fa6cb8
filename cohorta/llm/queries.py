"""Queries that run each operator on the full tables in a dataset directory, using production settings.

The directory contains ``documents``, ``labels``, ``benchmark`` and ``pages``, each as ``<name>.parquet``. Results
contain digests instead of full texts, so runs are cheap to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohorta.folders import HadoopPath
from cohorta.llm.context_tree import code_lengths
from cohorta.llm.corpus import materialize
from cohorta.llm.decontamination import detect_contamination
from cohorta.llm.exact_dedup import find_exact_duplicates
from cohorta.llm.mixing import mix_sources
from cohorta.llm.simhash import find_near_duplicates
from cohorta.llm.substring_dedup import remove_repeats
from cohorta.llm.suffix_dedup import remove_repeated_bytes
from cohorta.llm.toxicity import fit_toxicity, score_toxicity
from cohorta.llm.unigram import unigram_scores
from cohorta.llm.warc import read_archives, resolve_revisits, write_archives
from cohorta.runtime import new_temp_path

TOXICITY_THRESHOLD = 0.7


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the dataset directory."""
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def training_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the training labels for the toxicity model. One third is held out for evaluation."""
    return read_table(spark, sf_dir, "labels").filter(~_in_fold(1, of=3))


def source_weight() -> Column:
    """Return source weights that cycle through 1, 2, 3 in source name order."""
    return F.col("source_rank") % 3 + 1


def simhash_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash (3-word shingles) and the smallest id in its component (Hamming distance <= 2)."""
    components = find_near_duplicates(
        read_table(spark, sf_dir, "documents"), shingle_words=3, max_distance=2
    )
    return components.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train the toxicity model on two thirds of the labels and score every document."""
    documents = read_table(spark, sf_dir, "documents")
    return score_toxicity(
        documents, fit_toxicity(documents, training_labels(spark, sf_dir))
    ).select(
        "doc_id",
        _in_fold(1, of=3).alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        F.size("passages").alias("n_passages"),
    )


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each document to the one kept from its group of exact duplicates, after normalising whitespace."""
    return find_exact_duplicates(read_table(spark, sf_dir, "documents"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove every 50-word sequence that also occurs in a document with a smaller id."""
    deduplicated = remove_repeats(read_table(spark, sf_dir, "documents"), min_words=50)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document with context-tree weighting and a unigram baseline, both trained on 6/7 of the corpus."""
    documents = read_table(spark, sf_dir, "documents")
    is_held_out = _in_fold(2, of=7)
    baseline_scores = unigram_scores(documents, ~is_held_out).withColumnRenamed(
        "log10_probability", "base_score"
    )
    baseline_scores = materialize(baseline_scores, "baseline")
    model_scores = code_lengths(documents, ~is_held_out).withColumnRenamed(
        "log10_probability", "score"
    )
    return baseline_scores.join(model_scores, "doc_id").select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "bits_per_byte",
    )


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a 10-gram from a benchmark item."""
    documents, benchmark = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return detect_contamination(
        documents, benchmark, window_words=10, slop=2
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(cast(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "contaminated",
        "bigint(size(near_item_ids)) AS n_near_items",
    )


def archive_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back, and summarize each record."""
    archive_dir = HadoopPath(spark, new_temp_path(spark, "archives"))
    archive_dir.create_temporary()
    write_archives(read_table(spark, sf_dir, "pages"), archive_dir.path)
    payload_cols = {
        "payload_bytes": F.octet_length("payload").cast("long"),
        "payload_digest": F.sha1("payload"),
    }
    records = materialize(
        read_archives(spark, archive_dir.path)
        .withColumns(payload_cols)
        .drop("payload", "url"),
        "records",
    )
    return resolve_revisits(records, list(payload_cols)).select(
        "page_id", *payload_cols, "record_type", "refers_to"
    )


def repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove every 50-byte substring that also occurs in a document with a smaller id."""
    deduplicated = remove_repeated_bytes(
        read_table(spark, sf_dir, "documents"), min_bytes=50
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a source-weighted mix of the same size as the corpus."""
    plan = mix_sources(
        read_table(spark, sf_dir, "documents"),
        source_weight(),
        total_share=1.0,
        max_copies=3,
    )
    return plan.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )


def _in_fold(fold: int, of: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % of == fold
