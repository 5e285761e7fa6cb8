"""Brute-force reference implementations shared by several tests."""


def connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    roots = {
        node: node
        for node in [*nodes, *(endpoint for edge in edges for endpoint in edge)]
    }
    while any(roots[left] != roots[right] for left, right in edges):
        for left, right in edges:
            roots[left] = roots[right] = min(roots[left], roots[right])
    return roots


def find_duplicate_positions(sequences, window):
    """Map each ID to the positions covered by an n-gram of length ``window`` that also occurs under a smaller ID."""
    seen, positions = set(), {}
    for doc_id, sequence in sorted(sequences.items()):
        ngrams = [
            sequence[start : start + window]
            for start in range(len(sequence) - window + 1)
        ]
        positions[doc_id] = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(window)
        }
        seen.update(ngrams)
    return positions
