"""Deterministic, hash-based random numbers."""


def uniform(*hash_inputs: object) -> str:
    """Hash the given expressions, usually a seed and a key, to a uniform value in [0, 1).

    Unlike ``rand``, this doesn't depend on row order or partitioning, so reruns and task retries sample the same rows.
    """
    return f"shiftrightunsigned(xxhash64({', '.join(map(str, hash_inputs))}), 11) / {2**53}D"
