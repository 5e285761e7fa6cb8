"""Mix sources to target weights using pivotal sampling (Deville and Tillé, 1998), implemented in pure Spark SQL.

A source's target divided by its size is the expected number of copies of each of its documents. The integer part is
deterministic. The fractional part is sampled pairwise: fractional mass (in words) is randomly transferred between two
documents, preserving both expectations, until one is rounded up or down. The other carries over to the next pair.
Small groups are sampled in parallel and their residuals are merged by tree aggregation, so no task processes much of a
large source.
"""

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohorta.functions.draws import uniform
from cohorta.llm.corpus import (
    WORD_PATTERN,
    deduplicate_by_id,
    materialize,
    prepare_corpus,
)
from cohorta.llm.joins import broadcast_if_small, join_lookup
from cohorta.runtime import union_all

FAN_IN = 128


def mix_sources(
    documents: DataFrame,
    weight: Column,
    total_share: float = 1.0,
    max_copies: int = 3,
    seed: int = 42,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Return each document's ``size`` in words, ``source``, ``source_size``, source ``target`` and number of ``copies``.

    ``weight`` is an expression over ``source`` and ``source_rank``, the zero-based rank of the source in code point
    order, nulls last. ``total_share`` of the corpus word count is allocated to the sources by weight. Each target is
    capped at ``max_copies`` times the source's size, and the excess is redistributed to the other sources. A null or
    negative weight is treated as 0.

    A source's sampled size differs from its target by at most half the size of one of its documents. A null source is
    treated as a regular source. A null or blank text has size 0 and gets no copies. Random draws are hashed from
    ``seed`` and the ids, so results are deterministic across reruns and task retries.

    Rows with a null id are dropped, and duplicate ids keep the maximum text. Long texts are not truncated, extra
    columns are ignored, and empty input returns no rows.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    # source_key is a non-null join key that preserves the sort order of source.
    doc_sizes = prepare_corpus(documents, source=F.col("source").cast("string")).select(
        "doc_id",
        "source",
        F.expr("coalesce('0' || source, '1')").alias("source_key"),
        F.regexp_count("text", F.lit(WORD_PATTERN)).cast("long").alias("size"),
    )
    doc_sizes = materialize(doc_sizes, "sizes")
    targets = materialize(
        _compute_source_targets(doc_sizes, weight, total_share, max_copies), "targets"
    )
    rate = F.expr("if(size > 0, target / source_size, 0D)")
    doc_rates = join_lookup(doc_sizes, targets, ["source_key"]).withColumn("rate", rate)

    fractions = doc_rates.selectExpr(
        "source_key", "n_rows", "doc_id", "size", "(rate - floor(rate)) * size AS mass"
    )
    max_source_rows = targets.agg(F.max("n_rows")).first()[0] or 0
    rounded_up = _sample_fractional_copies(
        fractions, max_source_rows, seed, fan_in
    ).withColumn("extra", F.lit(1))
    return doc_rates.join(rounded_up, "doc_id", "left").selectExpr(
        "doc_id",
        "size",
        "source",
        "source_size",
        "target",
        "int(floor(rate)) + coalesce(extra, 0) AS copies",
    )


def apply_mixing_plan(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate documents according to ``plan``, numbering them from 1 in ``copy`` (overwritten if it exists)."""
    copy_counts = broadcast_if_small(
        materialize(
            plan.filter("copies > 0").selectExpr("doc_id", "copies AS copy"), "copies"
        )
    )
    sampled_docs = deduplicate_by_id(documents).drop("copy").join(copy_counts, "doc_id")
    return sampled_docs.withColumn("copy", F.explode(F.sequence(F.lit(1), "copy")))


def _compute_source_targets(
    doc_sizes: DataFrame, weight: Column, total_share: float, max_copies: int
) -> DataFrame:
    """Compute the target word count of each source by water-filling.

    Sources reach their limits in ascending order of limit per unit weight. Each source gives a candidate level: the
    remaining words per unit of remaining weight, assuming all preceding sources are capped. The true level is the
    maximum of these candidates.
    """
    sources = (
        doc_sizes.groupBy("source_key", "source")
        .agg(F.count("*").alias("n_rows"), F.sum("size").alias("source_size"))
        .withColumn(
            "source_rank", F.row_number().over(Window.orderBy("source_key")) - 1
        )
        .withColumn("weight", F.greatest(weight.cast("double"), F.lit(0.0)))
        .withColumn(
            "limit", F.expr(f"if(weight > 0, double(source_size * {max_copies}), 0D)")
        )
    )
    fill_order = Window.orderBy(F.try_divide("limit", "weight"), "source_key")
    all_rows = fill_order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_rows = fill_order.rowsBetween(Window.unboundedPreceding, -1)
    remaining_words = F.sum("source_size").over(all_rows) * total_share - F.coalesce(
        F.sum("limit").over(preceding_rows), F.lit(0.0)
    )
    reverse_fill_order = Window.orderBy(
        F.try_divide("limit", "weight").desc(), F.desc("source_key")
    )
    levels = sources.withColumn(
        "level", F.try_divide(remaining_words, F.sum("weight").over(reverse_fill_order))
    )
    target = F.least("limit", F.col("weight") * F.max("level").over(all_rows))
    return levels.select("source_key", "n_rows", "source_size", target.alias("target"))


def _sample_fractional_copies(
    fractions: DataFrame, max_source_rows: int, seed: int, fan_in: int
) -> DataFrame:
    """Return the ids of the documents whose fractional ``mass`` is rounded up to a full copy."""
    rounded_up = []
    for level in count(1):
        node = F.expr(
            f"pmod(xxhash64({seed}, 'node', {level}, doc_id), ceil(n_rows / {fan_in**level}D))"
        )
        candidate_expr = (
            f"struct(size, doc_id, mass, {uniform(seed, level, 'doc_id')} AS draw)"
        )
        nodes = (
            fractions.filter("mass > 0")
            .groupBy("source_key", "n_rows", node.alias("node"))
            .agg(
                F.expr(f"sort_array(collect_list({candidate_expr}), false)").alias(
                    "entrants"
                )
            )
            .select(
                "source_key",
                "n_rows",
                F.aggregate("entrants", _empty_candidate(), _pivotal_step).alias(
                    "outcome"
                ),
            )
        )
        fractions = materialize(nodes, "pivotal-level").select(
            "source_key", "n_rows", "outcome.*"
        )
        rounded_up.append(fractions.select(F.explode("raised").alias("doc_id")))
        if fan_in**level >= max_source_rows:
            return union_all(
                [*rounded_up, fractions.filter("2 * mass > size").select("doc_id")]
            )


def _empty_candidate() -> Column:
    return F.expr(
        "struct(0L AS size, bigint(NULL) AS doc_id, 0D AS mass, cast(array() AS array<long>) AS raised)"
    )


def _pivotal_step(held: Column, entrant: Column) -> Column:
    """Transfer mass between the undecided document and the next until one is rounded; carry the other forward."""
    total_mass = held["mass"] + entrant["mass"]
    max_mass = F.least(held["size"], total_mass)
    min_mass = total_mass - F.least(entrant["size"], total_mass)

    def build_state(document: Column, mass: Column, rounded_up_ids: Column) -> Column:
        fields = (document[name].alias(name) for name in ("size", "doc_id"))
        return F.struct(*fields, mass.alias("mass"), rounded_up_ids.alias("raised"))

    def transfer_mass(recipient: Column, donor: Column) -> Column:
        rounded_up_state = build_state(
            donor,
            total_mass - recipient["size"],
            F.concat(held["raised"], F.array(recipient["doc_id"])),
        )
        return F.when(total_mass >= recipient["size"], rounded_up_state).otherwise(
            build_state(recipient, total_mass, held["raised"])
        )

    held_is_recipient = (
        entrant["draw"] * (max_mass - min_mass) < held["mass"] - min_mass
    )
    return F.when(held_is_recipient, transfer_mass(held, entrant)).otherwise(
        transfer_mass(entrant, held)
    )
