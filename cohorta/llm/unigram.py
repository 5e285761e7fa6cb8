"""Unigram model with add-one smoothing, used as a baseline for language model scores."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohorta.llm.corpus import materialize, prepare_corpus
from cohorta.llm.key_tables import (
    MAX_FREQUENT_KEYS,
    count_keys,
    sum_per_document,
    token_stream,
)


def unigram_scores(
    documents: DataFrame,
    train_filter: Column,
    max_frequent_keys: int = MAX_FREQUENT_KEYS,
) -> DataFrame:
    """Return ``n_tokens``, ``n_known``, ``train_tokens`` and ``log10_probability`` for each document.

    Tokens are words, with A-Z lower-cased, followed by an end token. Null or empty text has only the end token. The
    model is trained on the documents where ``train_filter`` is true. With ``N`` training tokens and a vocabulary of
    size ``V``, a token seen ``c`` times has probability ``(c + 1) / (N + V + 1)``.

    Rows with a null id are dropped, and duplicate ids keep the greatest text. Long texts are not truncated, other
    columns are ignored, and empty input returns no rows.
    """
    corpus = prepare_corpus(documents, learn=F.coalesce(train_filter, F.lit(False)))
    counts = materialize(count_keys(corpus, _tokenize, "binary"), "word-counts")
    train_tokens, vocab_size = counts.selectExpr(
        "coalesce(sum(n_learnt), 0)", "count_if(n_learnt > 0)"
    ).first()
    token_scores = counts.selectExpr(
        "key",
        "n_rows",
        "double(n_learnt > 0) AS known",
        f"log10((n_learnt + 1) / {train_tokens + vocab_size + 1}D) AS log10_p",
    )
    return sum_per_document(
        corpus, _tokenize, token_scores, ["known", "log10_p"], max_frequent_keys
    ).selectExpr(
        "doc_id",
        "n_keys AS n_tokens",
        "bigint(known) AS n_known",
        f"{train_tokens}L AS train_tokens",
        "log10_p AS log10_probability",
    )


def _tokenize(rows: list[bytes]) -> pa.ListArray:
    """Split each text into tokens. The empty string after the token stream's trailing space is the end token."""
    return pc.split_pattern(
        pa.array([token_stream(text) for text in rows], pa.binary()), " "
    )
