"""Text corpus preparation for language model training. Nothing else in the library imports this subpackage.

=====================  ==========================================================================================
``exact_dedup``        exact deduplication using a 128-bit hash and a byte comparison
``simhash``            near-duplicate detection using SimHash fingerprints and a pivot distance table
``substring_dedup``    word-level substring deduplication by extending matches from winnowed anchors
``suffix_dedup``       byte-level substring deduplication using a logarithmic family of suffix arrays
``toxicity``           toxic span detection using maximal segments of token log-odds and extreme-value p-values
``context_tree``       bits-per-byte scoring using context-tree weighting; ``unigram`` is its baseline
``decontamination``    benchmark decontamination using phrase and proximity search in a positional index
``credentials``        secret detection, with weak candidates confirmed by the other parts of a credential
``warc``               WARC parsing, including segmented records, chunked bodies and revisit records
``mixing``             per-document copy counts that match the source weights, using pivotal rounding
``queries``            entry points that run each operator on a directory of tables with production settings
=====================  ==========================================================================================

The operators take a DataFrame with ``doc_id`` and ``text`` columns and handle edge cases the same way:

* Null text is treated as empty. Documents are never split, so the longest one must fit in a task's memory.
* Rows with a null id are dropped, since results could not refer to them.
* Rows with the same id are deduplicated, keeping the lexicographically greatest text.
* Other columns are ignored, regardless of their names. Empty input produces an empty result.
"""
