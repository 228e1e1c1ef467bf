"""The results of those corpus queries that SQL can state, in DuckDB's dialect.

The statements compare every window or pair, so they are for small tables. They share no code with
the operators.
"""

_LOWERCASE_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
)"""

BENCHMARK_CONTAMINATION_SQL = f"""
    WITH docs AS (SELECT doc_id, {_LOWERCASE_WORDS_SQL} AS words FROM documents),
    items AS (SELECT item_id, {_LOWERCASE_WORDS_SQL} AS words, least(len(words), 13) AS width FROM benchmark),
    phrases AS (
        SELECT item_id, unnest([words[i : i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS phrase
        FROM items WHERE width > 0
    ), windows AS (
        SELECT doc_id, width, unnest(range(1, len(words) - width + 2)) AS start,
            unnest([words[i : i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS phrase
        FROM docs, (SELECT DISTINCT width FROM items WHERE width > 0)
    ), hits AS (
        SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + width)) AS place
        FROM windows JOIN phrases USING (phrase)
    )
    SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
        sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
        n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
    FROM docs LEFT JOIN hits USING (doc_id) GROUP BY doc_id
"""

ARCHIVED_PAGES_SQL = """
    WITH payloads AS (
        SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest,
            if(payload_bytes >= 100, nullif(min(page_id) OVER (PARTITION BY html), page_id), NULL) AS refers_to
        FROM pages
    )
    SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type,
        refers_to
    FROM payloads
"""

REPEATED_PASSAGES_SQL = r"""
    WITH docs AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
    windows AS (
        SELECT doc_id, unnest(range(1, len(words) - 48)) AS place,
            unnest([array_to_string(words[i : i + 49], ' ') FOR i IN range(1, len(words) - 48)]) AS passage
        FROM docs
    ), repeats AS (
        SELECT doc_id, place, true AS starts_repeat FROM windows
        QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)
    ), judged AS (
        SELECT *, count(starts_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) > 0 AS is_cut
        FROM (SELECT doc_id, unnest(words) AS word, unnest(range(1, len(words) + 1)) AS place FROM docs)
        LEFT JOIN repeats USING (doc_id, place)
    )
    SELECT doc_id, count(word) AS n_words, count(*) FILTER (is_cut) AS n_removed,
        sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_cut), '')) AS kept_sha256
    FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""
