"""DuckDB reference queries for the expected output of some corpus jobs, over tables named after the jobs' inputs."""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, sha1(payload) AS digest,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS response
    FROM pages
)
SELECT page_id, CAST(strlen(payload) AS BIGINT) AS payload_bytes,
       -- Five hexadecimal digits make four of base 32.
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
               1 + (CAST('0x' || substr(digest, 1 + 5 * (place // 4), 5) AS BIGINT) >> (15 - 5 * (place % 4))) % 32
           ] FOR place IN range(32)
       ], '') AS payload_digest,
       if(page_id = response, 'response', 'revisit') AS record_type, nullif(response, page_id) AS refers_to
FROM payloads
"""

# Expects an ``occurrences`` table with one row per occurrence of a ``word``.
VARIANT_GROUPS_SQL = """
WITH RECURSIVE words AS (
    SELECT word, count(*) AS n FROM occurrences WHERE length(word) >= 5 GROUP BY word HAVING n >= 3
), gaps AS (
    SELECT word, place, word[:place - 1] || word[place + 1:] AS rest
    FROM (SELECT word, unnest(range(1, length(word) + 1)) AS place FROM words)
), near AS (
    SELECT one.word, other.word AS other FROM gaps one JOIN gaps other USING (place, rest) WHERE one.word != other.word
    UNION SELECT word, rest FROM gaps
    UNION SELECT rest, word FROM gaps
), best AS (
    SELECT near.word, count(*) AS n_near, first(other ORDER BY n DESC, other) AS form, max(n) AS form_n
    FROM near JOIN words ON words.word = other GROUP BY near.word
), forms AS (
    SELECT word, n, coalesce(n_near, 0) AS n_near,
           if(best.form_n >= 2 * n, best.form, NULL) AS form, if(best.form_n >= 2 * n, best.form_n, NULL) AS form_n
    FROM words LEFT JOIN best USING (word)
), chains AS (
    SELECT word, word AS root, form AS onward FROM forms
    UNION ALL SELECT chains.word, forms.word, forms.form FROM chains JOIN forms ON forms.word = onward
)
SELECT word, form, root, n, n_near, form_n FROM forms JOIN chains USING (word) WHERE onward IS NULL
"""

LETTER_RUNS_SQL = """
SELECT doc_id, translate(run, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS word
FROM (SELECT doc_id, unnest(regexp_extract_all(text, '[A-Za-zÀ-ÿ]+')) AS run FROM documents)
"""

SPELLING_VARIANTS_SQL = (
    f"WITH occurrences AS ({LETTER_RUNS_SQL}) SELECT * FROM ({VARIANT_GROUPS_SQL})"
)
