"""Small synthetic corpora for tests."""

import random

from cohorta.runtime import create_small_df

DOCUMENTS_SCHEMA = "doc_id long, text string"


def make_text(seed, num_words, vocabulary=5000):
    """Generate deterministic random text. Texts from different seeds share no long passages."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def make_documents_df(spark, texts, num_partitions=3):
    """Create a documents DataFrame from a mapping of IDs to texts."""
    return create_small_df(spark, texts.items(), DOCUMENTS_SCHEMA).repartition(
        num_partitions
    )


def collect_by_id(df, *columns):
    """Collect the given columns into a dict keyed by the DataFrame's first column, asserting that keys are unique."""
    rows = df.collect()
    values_by_id = {
        row[0]: (
            row[columns[0]]
            if len(columns) == 1
            else tuple(row[name] for name in columns)
        )
        for row in rows
    }
    assert len(values_by_id) == len(rows)
    return values_by_id


def make_overlapping_texts(seed, num_documents, passages, separator=" "):
    """Generate texts that share substrings of varying length by concatenating random slices of ``passages``."""
    rng = random.Random(seed)

    def sample_slice():
        passage = rng.choice(passages)
        start, stop = sorted(rng.randrange(len(passage) + 1) for _ in range(2))
        return passage if rng.random() < 0.2 else passage[start:stop]

    ids = rng.sample(range(-50, 10 * num_documents), num_documents)
    return {
        doc_id: separator.join(
            x for _ in range(rng.randrange(5)) for x in sample_slice()
        )
        for doc_id in ids
    }


# Expected contents of ``make_edge_case_documents`` after null handling and deduplication by ID.
EDGE_CASE_TEXTS = {
    -7: make_text(1, 70),
    1: "",
    2: "",
    3: " \t\r\n\x0b\x0c ",
    4: make_text(1, 70),
    5: "zebra",
    6: "ÉCOLE Straße İ K \x00 \U0001f600 " * 12,
    7: make_text(2, 30_000),
    2**62: "la " * 400 + make_text(2, 90),
}


def make_edge_case_documents(spark):
    """Create documents with null and duplicate IDs, and null, blank and very long texts.

    The names of the extra columns collide with those the operators use internally.
    """
    rows = [
        *{**EDGE_CASE_TEXTS, 1: None}.items(),
        (4, make_text(1, 70)),
        (5, "aardvark"),
        (5, None),
        (None, make_text(1, 70)),
    ]
    colliding_columns = "count size copy start hash node score toxic term salt n_rows row learn wanted_id `a.b`".split()
    df = create_small_df(spark, rows, DOCUMENTS_SCHEMA).repartition(3)
    return df.selectExpr(
        "*",
        "string(NULL) AS source",
        *(f"map(1, 2) AS {name}" for name in colliding_columns),
    )


def make_empty_documents(spark):
    """Create an empty documents DataFrame."""
    return create_small_df(spark, [], f"{DOCUMENTS_SCHEMA}, source string")
