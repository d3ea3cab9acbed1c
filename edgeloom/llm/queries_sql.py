"""DuckDB equivalents of the queries in ``edgeloom.llm.queries`` that can be expressed in SQL."""

from string import ascii_lowercase, ascii_uppercase

_TEXT = "coalesce(text, '')"
_LOWERED = f"translate({_TEXT}, '{ascii_uppercase}', '{ascii_lowercase}')"
_WORD = r"'[^\x20\x09-\x0D]+'"
_ALPHANUMERIC_WORD = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"

NEAR_DUPLICATE_GROUPS = f"""
    WITH RECURSIVE
    split AS (SELECT doc_id, regexp_extract_all({_LOWERED}, {_WORD}) AS words FROM documents),
    shingles AS (
        SELECT DISTINCT doc_id, unnest(list_transform(
            range(1, greatest(2, len(words))), lambda i: array_to_string(words[i:i + 1], ' ')
        )) AS shingle
        FROM split WHERE len(words) > 0),
    sizes AS (
        SELECT doc_id, count(shingle) AS n_shingles
        FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
    overlap AS (
        SELECT a.doc_id AS src, b.doc_id AS dst, count(*) AS shared
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
    links AS MATERIALIZED (
        SELECT src, dst FROM overlap JOIN sizes a ON a.doc_id = src JOIN sizes b ON b.doc_id = dst
        WHERE 100 * shared >= 80 * (a.n_shingles + b.n_shingles - shared)),
    reach(doc_id, other) AS (
        SELECT doc_id, doc_id FROM documents
        UNION
        SELECT doc_id, dst FROM reach JOIN links ON src = other)
    SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
    FROM reach JOIN sizes USING (doc_id) GROUP BY doc_id, n_shingles"""

SUBSTRING_REMOVALS = f"""
    WITH split AS (
        SELECT doc_id, regexp_extract_all(hex(encode({_TEXT})), '..') AS bytes FROM documents),
    placed AS (
        SELECT doc_id, unnest(range(len(bytes))) AS place, unnest(bytes) AS byte,
               unnest(list_transform(
                   range(len(bytes) - 49), lambda i: array_to_string(bytes[i + 1:i + 50], '')
               )) AS string
        FROM split),
    judged AS (
        SELECT *, string IS NOT NULL AND min(doc_id) OVER (PARTITION BY string) < doc_id AS repeats
        FROM placed),
    covered AS (
        SELECT *, bool_or(repeats) OVER (
            PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed
        FROM judged),
    runs AS (
        SELECT *, lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS continues
        FROM covered)
    SELECT doc_id, count(byte) AS n_bytes, count(*) FILTER (removed) AS n_removed,
           count(*) FILTER (removed AND NOT continues) AS n_spans,
           sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), '')))
               AS kept_sha256
    FROM documents LEFT JOIN runs USING (doc_id) GROUP BY doc_id"""

CONTAMINATION = f"""
    WITH texts AS (
        SELECT doc_id, regexp_extract_all({_LOWERED}, {_ALPHANUMERIC_WORD}) AS words
        FROM documents),
    items AS (
        SELECT item_id, regexp_extract_all({_LOWERED}, {_ALPHANUMERIC_WORD}) AS words,
               least(13, len(words)) AS size
        FROM benchmark WHERE size > 0),
    patterns AS (
        SELECT item_id, unnest(list_transform(
            range(len(words) - size + 1), lambda i: array_to_string(words[i + 1:i + size], ' ')
        )) AS pattern
        FROM items),
    windows AS (
        SELECT doc_id, size, unnest(range(len(words) - size + 1)) AS place, unnest(list_transform(
            range(len(words) - size + 1), lambda i: array_to_string(words[i + 1:i + size], ' ')
        )) AS pattern
        FROM texts, (SELECT DISTINCT size FROM items)),
    hits AS (
        SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + size)) AS word
        FROM windows JOIN patterns USING (pattern))
    SELECT doc_id, len(words) AS n_words, count(DISTINCT word) AS n_hit,
           count(DISTINCT item) AS n_items,
           sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
           n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
    FROM texts LEFT JOIN hits USING (doc_id) GROUP BY doc_id, n_words"""

BOILERPLATE_REMOVALS = rf"""
    WITH split AS (SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents),
    numbered AS (
        SELECT doc_id, source, unnest(range(len(parts))) AS number, unnest(parts) AS line
        FROM split),
    lines AS (
        SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS bare
        FROM numbered),
    widespread AS (
        SELECT bare FROM lines WHERE bare <> '' GROUP BY bare HAVING count(DISTINCT source) >= 3),
    shared AS (SELECT * FROM lines SEMI JOIN widespread USING (bare)),
    holders AS (SELECT * FROM documents SEMI JOIN shared USING (doc_id)),
    copies AS ({NEAR_DUPLICATE_GROUPS.replace("documents", "holders")}),
    firsts AS (
        SELECT bare, first(source ORDER BY doc_id, source) AS source
        FROM shared JOIN copies USING (doc_id)
        WHERE source IS NOT NULL GROUP BY bare, component_id),
    boilerplate AS (SELECT bare FROM firsts GROUP BY bare HAVING count(DISTINCT source) >= 3),
    marked AS (SELECT *, bare IN (FROM boilerplate) AS common, strlen(line) + 1 AS size FROM lines),
    judged AS (
        SELECT *, sum(if(common, size, 0)) OVER own AS lost, sum(size) OVER own AS total,
               common AND NOT (lost >= 400 AND 100 * lost >= 80 * total) AS removed
        FROM marked WINDOW own AS (PARTITION BY doc_id)),
    cleaned AS (
        SELECT doc_id, count(*) FILTER (removed) AS n_removed,
               coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT removed), '') AS text
        FROM judged GROUP BY doc_id)
    SELECT doc_id, cleaned.text, coalesce(n_removed, 0) AS n_removed
    FROM documents LEFT JOIN cleaned USING (doc_id)"""

ARCHIVED_PAGES = """
    WITH payloads AS (
        SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
               sha256(coalesce(html, '')) AS payload_digest,
               min(page_id) OVER (PARTITION BY html) AS original,
               payload_bytes >= 100 AND original < page_id AS is_copy
        FROM pages)
    SELECT page_id, payload_bytes, payload_digest,
           CASE WHEN is_copy THEN 'revisit' ELSE 'response' END AS record_type,
           CASE WHEN is_copy THEN original END AS refers_to
    FROM payloads"""
