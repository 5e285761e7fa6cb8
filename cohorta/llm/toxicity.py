"""Toxic passage detection using maximal-scoring segments.

1. *Token scores.* Words and stems are scored by their log-odds of occurring in toxic versus clean text, under a
   Dirichlet prior. Those with strong evidence form the lexicon; all other tokens get a slightly negative score.
2. *Segments.* A linear scan (Ruzzo and Tompa, 1999) finds all maximal-scoring segments of a text.
3. *Extreme values.* In clean text, high-scoring segments follow a Poisson process with an exponential tail, so the
   maximum has a Gumbel distribution (Karlin and Altschul, 1990). A segment's p-value thus accounts for text length.
4. *Document scores.* Evidence is summed over significant segments and mapped to a probability by a logistic curve.

Steps 3 and 4 are fitted on a calibration fold, scored with a trial lexicon that was trained without that fold.
"""

import math
import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from cohorta.functions.draws import uniform
from cohorta.llm.batches import Batches, split_batches, to_utf8_bytes
from cohorta.llm.corpus import materialize, prepare_corpus
from cohorta.llm.joins import broadcast_if_small

STEM_LENGTHS = (3, 4, 5, 6, 7)
CALIBRATION_FOLDS = 5
REPEAT_WINDOW_TOKENS = 500
PRIOR_SEGMENTS = 10

_TOKEN_PATTERN = re.compile(r"\w+")
# Suffix that distinguishes a whole word in the lexicon from a stem with the same letters.
_WHOLE_WORD_MARKER = "$"
_PASSAGES_TYPE = pa.list_(
    pa.struct({"start": pa.int32(), "stop": pa.int32(), "log_odds": pa.float64()})
)


@dataclass(frozen=True)
class ToxicitySettings:
    """Settings for lexicon training and passage reporting."""

    max_examples: int = 500_000
    """Larger training sets are randomly downsampled to about this many documents, to avoid shuffling the text."""
    prior_weight: float = 1.0
    """Pseudo-count per word, split between the classes in proportion to their token counts."""
    min_log_odds: float = 3.0
    """Minimum log-odds for a word or stem to be included in the lexicon."""
    min_evidence: float = 9.0
    """Minimum log-likelihood ratio against chance, also required for inclusion in the lexicon."""
    lexicon_size: int = 200_000
    """Maximum number of entries, which bounds the broadcast size. The entries with the most evidence are kept."""
    max_word_length: int = 64
    """Longer words are represented by their stems only."""
    significance: float = 0.05
    """Maximum p-value of a reported passage."""


@dataclass(frozen=True)
class Lexicon:
    """Log-odds of toxic words and stems, with a background score for all other tokens."""

    entries: dict[str, float]
    background: float

    def log_odds(self, token: str) -> float:
        """Return the highest log-odds among the token's whole word and its stems."""
        word = token.lower()
        if (word + _WHOLE_WORD_MARKER)[: STEM_LENGTHS[0]] not in self._openings:
            return self.background
        features = (
            word + _WHOLE_WORD_MARKER,
            *(word[:length] for length in STEM_LENGTHS if length <= len(word)),
        )
        return max(self.entries.get(feature, self.background) for feature in features)

    @cached_property
    def _openings(self) -> set[str]:
        """Prefixes of the lexicon entries, used to reject most tokens with a single lookup."""
        return {feature[: STEM_LENGTHS[0]] for feature in self.entries}


@dataclass(frozen=True)
class SegmentScoreDistribution:
    """Null distribution of segment scores in clean text.

    Segments occur at ``rate`` per token, and their excess over ``floor`` is exponential with parameter ``decay``.
    """

    floor: float
    rate: float
    decay: float

    def surprise(self, log_odds: Column, n_tokens: Column) -> Column:
        """Return the negative log-probability that a clean text of this length has a segment scoring this high."""
        log_expected = F.log(n_tokens * self.rate) - self.decay * (
            log_odds - self.floor
        )
        return F.when(log_expected < -30, -log_expected).otherwise(
            -F.log(-F.expm1(-F.exp(log_expected)))
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted parameters for toxicity scoring."""

    lexicon: Lexicon
    law: SegmentScoreDistribution
    intercept: float
    slope: float
    significance: float


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Fit a model on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``), up to ``max_examples``.

    Null labels and labels without a matching document are ignored. A document with conflicting labels is toxic. Words
    in toxic text count once per distinct pair of neighbours, so duplicates don't inflate the scores of harmless words.
    If either class has no examples, the lexicon is empty and all documents get the same score.
    """
    doc_labels = labels.selectExpr(
        "bigint(doc_id) AS doc_id", "int(toxic) AS toxic"
    ).filter("toxic IN (0, 1)")
    doc_labels = materialize(
        doc_labels.groupBy("doc_id").agg((F.max("toxic") == 1).alias("toxic")), "labels"
    )
    doc_labels = doc_labels.filter(
        f"{uniform('doc_id')} * {doc_labels.count()} < {settings.max_examples}"
    )
    # Assign folds by content hash, so duplicates count once in calibration and can't leak into the trial lexicon.
    examples = (
        prepare_corpus(documents)
        .join(broadcast_if_small(doc_labels), "doc_id")
        .selectExpr("text", "toxic", "xxhash64(text) AS content")
        .selectExpr("*", f"pmod(content, {CALIBRATION_FOLDS}) = 0 AS calibrates")
    )
    counts = materialize(_feature_counts(examples, settings), "feature-counts")

    trial_lexicon = _build_lexicon(
        counts.selectExpr("feature", "trial_toxic AS toxic", "trial_clean AS clean"),
        settings,
    )
    calibration_df = materialize(
        _with_segments(examples.filter("calibrates"), trial_lexicon).distinct(),
        "calibration",
    )
    distribution = _fit_score_distribution(
        calibration_df.filter("NOT toxic"), trial_lexicon, settings
    )
    intercept, slope = _fit_calibration_curve(
        _with_evidence(calibration_df, distribution, settings.significance)
    )
    return ToxicityModel(
        _build_lexicon(counts, settings),
        distribution,
        intercept,
        slope,
        settings.significance,
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each document's toxicity probability (``score``), ``n_tokens`` and significant ``passages``.

    A passage has ``start`` and ``stop`` offsets in code points, ``log_odds`` and ``p_value``. Scores depend only on the
    text. Null or empty text has no passages and gets the lowest score. Scoring requires no shuffle.

    Rows with a null id are dropped, and duplicate ids keep the greatest text. Long texts are not truncated, other
    columns are ignored, and empty input returns no rows.
    """
    evidence_df = _with_evidence(
        _with_segments(prepare_corpus(documents), model.lexicon),
        model.law,
        model.significance,
    )
    score = 1 / (1 + F.exp(-model.intercept - model.slope * F.col("evidence")))
    return evidence_df.select("doc_id", score.alias("score"), "n_tokens", "passages")


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Return all maximal-scoring segments as ``(start, stop, total)`` tuples, in linear time."""
    prefix_sums = np.concatenate([[0.0], np.cumsum(scores)])
    # Each candidate is (start, stop, index of the nearest earlier candidate that starts at a lower prefix sum).
    candidates: list[tuple[int, int, int]] = []
    for start in np.flatnonzero(scores > 0).tolist():
        stop, lower_idx = start + 1, len(candidates) - 1
        while True:
            while (
                lower_idx >= 0
                and prefix_sums[candidates[lower_idx][0]] >= prefix_sums[start]
            ):
                lower_idx = candidates[lower_idx][2]
            if (
                lower_idx < 0
                or prefix_sums[candidates[lower_idx][1]] >= prefix_sums[stop]
            ):
                break
            start, _, prev_idx = candidates[lower_idx]
            del candidates[lower_idx:]
            lower_idx = prev_idx
        candidates.append((start, stop, lower_idx))
    return [
        (start, stop, float(prefix_sums[stop] - prefix_sums[start]))
        for start, stop, _ in candidates
    ]


def _decode_texts(column: pa.Array) -> Iterable[str]:
    return (text.decode(errors="replace") for text in to_utf8_bytes(column))


def _count_words(batches: Batches) -> Batches:
    """Yield word counts for clean text, and each word with a hash of its two neighbours for toxic text."""
    for batch in split_batches(batches, "text", max_bytes=2**23):
        clean_counts, toxic_contexts = {False: Counter(), True: Counter()}, set()
        flags = zip(batch["toxic"].to_pylist(), batch["calibrates"].to_pylist())
        for text, (is_toxic, is_calibration) in zip(
            _decode_texts(batch["text"]), flags
        ):
            words = list(map(str.lower, _TOKEN_PATTERN.findall(text)))
            if is_toxic:
                context_hashes = map(
                    xxh3_64_intdigest,
                    map(str.encode, map(" ".join, zip(["", *words], [*words[1:], ""]))),
                )
                toxic_contexts.update(
                    (word, is_calibration, context >> 1, 0)
                    for word, context in zip(words, context_hashes)
                )
            else:
                clean_counts[is_calibration].update(words)
        rows = [
            *toxic_contexts,
            *(
                (word, fold, None, n)
                for fold, counts in clean_counts.items()
                for word, n in counts.items()
            ),
        ]
        if rows:
            schema = pa.schema(
                {
                    "word": pa.string(),
                    "calibrates": pa.bool_(),
                    "context": pa.int64(),
                    "n": pa.int64(),
                }
            )
            yield pa.record_batch(
                [list(column) for column in zip(*rows)], schema=schema
            )


def _feature_counts(examples: DataFrame, settings: ToxicitySettings) -> DataFrame:
    """Count each word and stem per class, both overall and excluding the calibration fold (``trial_*``).

    The empty feature holds the totals over all tokens. Features absent from toxic text are dropped, as they can't score
    above zero. A stem's toxic count excludes its top contributing word, so that it must generalize across words.
    """
    occurrences = examples.mapInArrow(
        _count_words, "word string, calibrates boolean, context long, n long"
    )
    context_counts = occurrences.groupBy("word", "context").agg(
        F.expr("bigint(context IS NOT NULL)").alias("toxic"),
        F.expr("bigint(context IS NOT NULL AND NOT min(calibrates))").alias(
            "trial_toxic"
        ),
        F.expr("sum(n)").alias("clean"),
        F.expr("sum(if(calibrates, 0, n))").alias("trial_clean"),
    )
    sums = [
        F.sum(name).alias(name)
        for name in ("toxic", "trial_toxic", "clean", "trial_clean")
    ]
    stems = ", ".join(
        f"if(length(word) >= {length}, left(word, {length}), NULL)"
        for length in STEM_LENGTHS
    )
    whole_word = f"if(length(word) <= {settings.max_word_length}, word || '{_WHOLE_WORD_MARKER}', NULL)"
    features = (
        context_counts.groupBy("word")
        .agg(*sums)
        .selectExpr("*", f"explode(array('', {whole_word}, {stems})) AS feature")
    )
    is_stem = f"feature != '' AND NOT endswith(feature, '{_WHOLE_WORD_MARKER}')"
    toxic_sums = (
        F.expr(f"sum({name}) - if({is_stem}, max({name}), 0)").alias(name)
        for name in ("toxic", "trial_toxic")
    )
    return (
        features.filter("feature IS NOT NULL")
        .groupBy("feature")
        .agg(*toxic_sums, *sums[2:])
        .filter("toxic > 0")
    )


def _build_lexicon(counts: DataFrame, settings: ToxicitySettings) -> Lexicon:
    totals = (
        counts.filter("feature = ''").selectExpr("sum(toxic)", "sum(clean)").first()
    )
    if not all(totals):
        return Lexicon({}, -1.0)
    total_toxic, total_clean = totals
    toxic_share = total_toxic / (total_toxic + total_clean)
    prior_weight = settings.prior_weight
    toxic, clean = F.col("toxic"), F.col("clean")
    log_odds = F.log(
        (toxic + prior_weight * toxic_share)
        / (clean + prior_weight * (1 - toxic_share))
    ) - math.log(total_toxic / total_clean)
    evidence = sum(
        F.when(
            observed > 0,
            observed * F.log(observed / ((toxic + clean) * expected_share)),
        ).otherwise(0.0)
        for observed, expected_share in ((toxic, toxic_share), (clean, 1 - toxic_share))
    )
    top_features = (
        counts.select(
            "feature", "toxic", log_odds.alias("log_odds"), evidence.alias("evidence")
        )
        .filter(
            (F.col("log_odds") >= settings.min_log_odds)
            & (F.col("evidence") >= settings.min_evidence)
        )
        .orderBy(F.desc("evidence"), "feature")
        .limit(settings.lexicon_size)
        .collect()
    )
    # Whole words are disjoint, as are stems of equal length. The group with the highest coverage determines the
    # probability mass left for background tokens.
    coverage = Counter()
    for row in top_features:
        coverage[
            (
                _WHOLE_WORD_MARKER
                if row.feature.endswith(_WHOLE_WORD_MARKER)
                else len(row.feature)
            )
        ] += row.toxic
    background = math.log1p(
        -(max(coverage.values(), default=0) + 1) / (total_toxic + 2)
    )
    return Lexicon({row.feature: row.log_odds for row in top_features}, background)


def _find_repeated_bigrams(tokens: list[str], positions: list[int]) -> list[int]:
    """Return the positions that end a bigram already seen within ``REPEAT_WINDOW_TOKENS``. Repeats add no evidence."""
    repeats, last_seen = [], {}
    for position in positions:
        bigram = tuple(tokens[max(position - 1, 0) : position + 1])
        if position - last_seen.get(bigram, -math.inf) <= REPEAT_WINDOW_TOKENS:
            repeats.append(position)
        last_seen[bigram] = position
    return repeats


def _with_segments(corpus: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Replace ``text`` with ``n_tokens`` and a ``passages`` array of all its maximal-scoring segments."""
    broadcast_entries = corpus.sparkSession.sparkContext.broadcast(lexicon.entries)
    background = lexicon.background

    def find_segments(batches: Batches) -> Batches:
        log_odds = Lexicon(broadcast_entries.value, background).log_odds
        for batch in split_batches(batches, "text"):
            token_counts, passages = [], []
            for text in _decode_texts(batch["text"]):
                tokens = _TOKEN_PATTERN.findall(text)
                scores = np.fromiter(map(log_odds, tokens), np.float64)
                scores[
                    _find_repeated_bigrams(tokens, np.flatnonzero(scores > 0).tolist())
                ] = background
                segments = maximal_segments(scores)
                spans = (
                    [token.span() for token in _TOKEN_PATTERN.finditer(text)]
                    if segments
                    else []
                )
                token_counts.append(len(scores))
                passages.append(
                    [
                        (spans[start][0], spans[stop - 1][1], total)
                        for start, stop, total in segments
                    ]
                )
            output_batch = batch.drop_columns("text").append_column(
                "n_tokens", pa.array(token_counts, pa.int64())
            )
            yield output_batch.append_column(
                "passages", pa.array(passages, _PASSAGES_TYPE)
            )

    added_schema = (
        "n_tokens long, passages array<struct<start: int, stop: int, log_odds: double>>"
    )
    return corpus.mapInArrow(
        find_segments,
        f"{corpus.drop('text').schema.toNullable().toDDL()}, {added_schema}",
    )


def _fit_score_distribution(
    clean_df: DataFrame, lexicon: Lexicon, settings: ToxicitySettings
) -> SegmentScoreDistribution:
    """Fit a peaks-over-threshold model above ``min_log_odds``, using the theoretical rate and decay as priors."""
    floor = settings.min_log_odds
    n_tokens, n_segments, total_excess = clean_df.selectExpr(
        "coalesce(sum(n_tokens), 0)",
        "coalesce(sum(size(passages)), 0)",
        f"coalesce(sum(aggregate(passages, 0D, (total, passage) -> total + passage.log_odds - {floor}D)), 0D)",
    ).first()
    tokens_per_segment = math.exp(floor) / -lexicon.background
    decay = (n_segments + PRIOR_SEGMENTS) / (round(total_excess, 6) + PRIOR_SEGMENTS)
    return SegmentScoreDistribution(
        floor, (n_segments + 1) / (n_tokens + tokens_per_segment), decay
    )


def _with_evidence(
    segmented_df: DataFrame, distribution: SegmentScoreDistribution, significance: float
) -> DataFrame:
    """Keep the significant passages and add ``evidence``, the sum of their negative log p-values.

    If no passage is significant, ``evidence`` falls back to the value of the best segment.
    """

    def with_surprise(passage: Column) -> Column:
        return passage.withField(
            "surprise", distribution.surprise(passage["log_odds"], F.col("n_tokens"))
        )

    def with_p_value(passage: Column) -> Column:
        return passage.withField("p_value", F.exp(-passage["surprise"])).dropFields(
            "surprise"
        )

    scored_df = segmented_df.withColumn(
        "passages", F.transform("passages", with_surprise)
    )
    significant = F.filter(
        "passages", lambda passage: passage["surprise"] >= -math.log(significance)
    )
    total_surprise = F.aggregate(
        significant, F.lit(0.0), lambda acc, passage: acc + passage["surprise"]
    )
    evidence = F.greatest(total_surprise, F.array_max("passages.surprise"))
    return scored_df.withColumns(
        {"evidence": evidence, "passages": F.transform(significant, with_p_value)}
    )


def _fit_calibration_curve(examples: DataFrame) -> tuple[float, float]:
    """Fit a logistic regression of the toxic label on ``evidence`` and return its intercept and slope.

    The MAP estimate is found by grid search over a histogram of at most 1,002 rows. The prior assumes that toxic
    documents are rare and that evidence is a log-likelihood ratio; it dominates when there are few examples.
    """
    histogram = examples.groupBy(
        "toxic", F.round(F.least("evidence", F.lit(50.0)), 1).alias("evidence")
    ).count()
    intercept, slope = np.meshgrid(
        np.linspace(-12, 6, 181), np.geomspace(0.05, 20, 101)
    )
    loss = ((intercept + 3) / 2) ** 2 / 2 + (np.log(slope) / 0.5) ** 2 / 2
    for is_toxic, evidence, n_documents in sorted(histogram.collect()):
        loss += n_documents * np.logaddexp(
            0, (-1 if is_toxic else 1) * (intercept + slope * evidence)
        )
    return float(intercept.flat[loss.argmin()]), float(slope.flat[loss.argmin()])
