"""Build a training mix from raw documents: toxicity filter, exact and near deduplication, decontamination, mixing.

Each stage takes the session, the previous stage's output and the input table directory. All but the last return the
input columns unchanged. As everywhere in ``cohorta.llm``, null text is treated as empty, rows with a null ID are
dropped, rows are deduplicated by ID, and empty input produces empty output.
"""

from collections.abc import Callable
from functools import partial, wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohorta.llm.corpus import deduplicate_by_id, materialize_result
from cohorta.llm.decontamination import detect_contamination
from cohorta.llm.exact_dedup import find_exact_duplicates
from cohorta.llm.joins import anti_join_ids
from cohorta.llm.mixing import mix_sources, apply_mixing_plan
from cohorta.llm.queries import (
    TOXICITY_THRESHOLD,
    read_table,
    source_weight,
    training_labels,
)
from cohorta.llm.simhash import find_near_duplicates
from cohorta.llm.toxicity import fit_toxicity, score_toxicity

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _make_filter_stage(rejected: Stage) -> Stage:
    """Wrap a function that selects documents to reject as a stage that anti-joins them out of its input."""

    @wraps(rejected)
    def stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        rejected_ids = materialize_result(
            spark, lambda: rejected(spark, docs, sf_dir).select("doc_id"), "rejected"
        )
        return anti_join_ids(deduplicate_by_id(docs), rejected_ids)

    return stage


@_make_filter_stage
def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``."""
    scores = score_toxicity(docs, fit_toxicity(docs, training_labels(spark, sf_dir)))
    return scores.filter(F.col("score") >= TOXICITY_THRESHOLD)


@_make_filter_stage
def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by whitespace-normalized text, keeping the smallest ID. Null text is treated as empty."""
    return find_exact_duplicates(docs).filter("NOT kept")


@_make_filter_stage
def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ID in each SimHash connected component. All documents without words share one component."""
    return find_near_duplicates(docs, shingle_words=3, max_distance=2).filter(
        "doc_id != component_id"
    )


@_make_filter_stage
def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return detect_contamination(
        docs, read_table(spark, sf_dir, "benchmark"), window_words=10, slop=0
    ).filter("contaminated")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to match the source weights. Each document with words appears up to three times, indexed by ``copy``."""
    return apply_mixing_plan(
        docs, mix_sources(docs, source_weight(), total_share=1.0, max_copies=3)
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet for the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_result(spark, partial(stage, spark, docs, sf_dir), name)
    return docs
