"""DuckDB equivalents for the parts of `queries` that can be expressed in SQL."""

BASE_QUALITY_MEASURES = r"""
    WITH split AS (
        SELECT doc_id, regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
            len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
            [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
        FROM (SELECT doc_id, coalesce(text, '') AS whole FROM documents)),
    windows AS (
        SELECT doc_id, start, list(word) OVER (PARTITION BY doc_id ORDER BY start ROWS 4 PRECEDING) AS five
        FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 4 AS start FROM split)),
    repeated AS (SELECT * FROM windows WHERE start > 0 QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1),
    covered AS (
        SELECT doc_id, count(DISTINCT place) AS places
        FROM (SELECT doc_id, unnest(range(start, start + 5)) AS place FROM repeated) GROUP BY doc_id)
    SELECT doc_id, len(words) AS n_words, length(coalesce(array_to_string(words, ''), '')) AS word_chars, n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(places, 0) AS n_repeat_words,
        n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
    FROM split LEFT JOIN covered USING (doc_id)"""

VERBATIM_LEAKS = r"""
    WITH items AS (SELECT trim(regexp_replace(lower(text), '\s+', ' ', 'g')) AS item FROM benchmark),
    texts AS (SELECT doc_id, regexp_replace(lower(text), '\s+', ' ', 'g') AS text FROM documents)
    SELECT DISTINCT doc_id FROM texts JOIN items ON length(item) >= 16 AND contains(text, item)"""

# DuckDB does not support base32, so the digest is hex-encoded.
ARCHIVE_RECORDS = """
    SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
        if(page_id = original, 'response', 'revisit') AS record_type, nullif(original, page_id) AS refers_to
    FROM (
        SELECT page_id, coalesce(html, '') AS payload, min(page_id) OVER (PARTITION BY payload) AS original
        FROM pages)"""
