"""DuckDB SQL reference implementations of selected queries, used to verify results in tests."""

WARC_ROUND_TRIP = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha256(coalesce(html, '')) AS payload_digest,
           if(payload_bytes >= 100, min(page_id) OVER (PARTITION BY html), page_id) AS original
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
       if(original = page_id, 'response', 'revisit') AS record_type,
       nullif(original, page_id) AS refers_to
FROM payloads
"""

DECONTAMINATION = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT true AS is_item, item_id AS id, text FROM benchmark
          UNION ALL SELECT false, doc_id, text FROM documents)
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM texts WHERE is_item AND len(words) > 0
), runs AS (
    SELECT is_item, id, size, start, list(word) OVER (
        PARTITION BY is_item, id ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM (SELECT is_item, id, len(words) AS size, unnest(words) AS word,
                 generate_subscripts(words, 1) AS start FROM texts)
), windows AS (
    SELECT is_item, id, start, width, array_to_string(run[1:width], ' ') AS phrase
    FROM runs JOIN widths ON width <= len(run) AND (NOT is_item OR width = least(size, 10))
), hits AS (
    SELECT d.id, CAST(i.id AS VARCHAR) AS item, unnest(range(d.start, d.start + d.width)) AS word
    FROM windows d JOIN windows i ON d.phrase = i.phrase AND i.is_item AND NOT d.is_item
), found AS (
    SELECT id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item)) AS items
    FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       items IS NOT NULL AS contaminated
FROM texts LEFT JOIN found USING (id) WHERE NOT is_item
"""

SOURCE_DIVERGENCE = r"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            AS text
    FROM documents
), uses AS (
    SELECT doc, lang, source,
        unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM docs
), kept AS (
    SELECT lang, term FROM uses GROUP BY ALL HAVING count(DISTINCT doc) >= 10
), sources AS (
    SELECT DISTINCT lang, source FROM docs
), counts AS (
    SELECT lang, source, term, count(doc) AS n
    FROM sources JOIN kept USING (lang) LEFT JOIN uses USING (lang, source, term) GROUP BY ALL
), shares AS (
    SELECT *, 1 + 1000000000 * (n + 2) // sum(n + 2) OVER (PARTITION BY lang, source) AS p
    FROM counts
), overall AS (
    SELECT lang, term, 1 + 1000000000 * (n + 2) // sum(n + 2) OVER (PARTITION BY lang) AS q
    FROM (SELECT lang, term, sum(n) AS n FROM counts GROUP BY ALL)
), gaps AS (
    SELECT lang, a.source, b.source AS item, (a.p - b.p) * (a.p - b.p) // (a.p + b.p) AS gap
    FROM shares a JOIN shares b USING (lang, term)
    UNION ALL SELECT lang, a.source, b.source, 0 FROM sources a JOIN sources b USING (lang)
), items AS (
    SELECT lang, source, 'pair' AS part, item, sum(gap) AS value
    FROM gaps WHERE source != item GROUP BY ALL
    UNION ALL SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q)
    FROM shares JOIN overall USING (lang, term) WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
    (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank
FROM items QUALIFY part = 'pair' OR rank <= 10
"""
