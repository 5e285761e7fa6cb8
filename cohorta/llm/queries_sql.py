"""DuckDB reference SQL for the ``queries`` expressible in SQL. Each defines the result, not the operator's algorithm."""

EXACT_COPIES_SQL = r"""
WITH normalised AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents)
SELECT doc_id, min(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
       doc_id = min(doc_id) OVER equal AS kept, sha256(text) AS text_sha256
FROM normalised
WINDOW equal AS (PARTITION BY text)
"""

REPEATED_PASSAGES_SQL = r"""
WITH worded AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded),
windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 50 THEN string_agg(word, ' ') OVER ahead END AS passage
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)),
judged AS (SELECT *, passage IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS repeats FROM windows),
covered AS (SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS gone FROM judged)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""

_TERMS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_OVERLAP_SQL = f"""
WITH worded AS (SELECT doc_id, {_TERMS_SQL} AS terms FROM documents),
postings AS (SELECT doc_id, unnest(terms) AS term, generate_subscripts(terms, 1) AS place FROM worded),
frequencies AS (SELECT term, count(*) AS frequency FROM postings GROUP BY term),
items AS (SELECT item_id, {_TERMS_SQL} AS terms, least(len(terms), 10) AS width FROM benchmark),
windows AS (SELECT *, unnest(range(1, len(terms) - width + 2)) AS start FROM items WHERE width > 0),
window_terms AS (
    SELECT item_id, start, width, unnest(terms[start:start + width - 1]) AS term, unnest(range(width)) AS step
    FROM windows),
rarest AS (
    SELECT * FROM window_terms JOIN frequencies USING (term)
    QUALIFY row_number() OVER (PARTITION BY item_id, start ORDER BY frequency, step) = 1),
places AS (SELECT item_id, start, doc_id, place - step AS origin FROM rarest JOIN postings USING (term)),
matches AS (
    SELECT doc_id, item_id, origin, width, count(DISTINCT step) FILTER (place = origin + step) = width AS exact
    FROM places JOIN window_terms USING (item_id, start) JOIN postings USING (doc_id, term)
    WHERE abs(place - origin - step) <= 2
    GROUP BY doc_id, item_id, start, origin, width
    HAVING count(DISTINCT step) = width),
found AS (
    SELECT doc_id, list_unique(flatten(list(range(origin, origin + width)) FILTER (exact))) AS hits,
           list(DISTINCT item_id::VARCHAR) FILTER (exact) AS ids, count(DISTINCT item_id) AS all_items
    FROM matches GROUP BY doc_id)
SELECT doc_id, len(terms) AS n_words, coalesce(hits, 0)::BIGINT AS n_hit, coalesce(len(ids), 0) AS n_items,
       sha256(coalesce(array_to_string(list_sort(ids), ','), '')) AS items_sha256, n_hit > 0 AS contaminated,
       coalesce(all_items, 0) - n_items AS n_near_items
FROM worded LEFT JOIN found USING (doc_id)
"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, max(page_id) OVER (PARTITION BY coalesce(html, '')) AS last_id
    FROM pages)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       CASE WHEN payload_bytes >= 1000 AND page_id < last_id THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN record_type = 'revisit' THEN last_id END AS refers_to
FROM payloads
"""
