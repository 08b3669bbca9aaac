"""What some of the named queries return, stated plainly for DuckDB; the tests compare them."""

EXACT_DUPLICATE_GROUPS = """
    SELECT doc_id,
           max(doc_id) OVER same AS keep_id,
           count(*) OVER same AS group_size,
           doc_id = max(doc_id) OVER same AS kept,
           sha256(coalesce(text, '')) AS text_sha256
    FROM documents
    WINDOW same AS (PARTITION BY coalesce(text, ''))"""

QUALITY_COUNTS = r"""
    WITH texts AS (
        SELECT doc_id, coalesce(text, '') AS body,
               regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
        FROM documents),
    placed AS (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
    runs AS (
        SELECT doc_id, place,
               word || ' ' || lead(word) OVER along || ' ' || lead(word, 2) OVER along AS run
        FROM placed WINDOW along AS (PARTITION BY doc_id ORDER BY place)),
    repeated AS (
        SELECT doc_id, place FROM runs WHERE run IS NOT NULL
        QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1),
    covered AS (
        SELECT doc_id, count(DISTINCT place + step) AS n
        FROM repeated, range(3) AS steps(step) GROUP BY doc_id),
    doubled AS (
        SELECT doc_id, count(*) - count(DISTINCT line) AS n
        FROM (SELECT doc_id, unnest(string_split(body, chr(10))) AS line FROM texts)
        WHERE regexp_matches(line, '[^\x20\x09-\x0D]') GROUP BY doc_id)
    SELECT doc_id,
           len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           length(regexp_replace(body, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
           coalesce(doubled.n, 0) AS n_dup_lines,
           coalesce(covered.n, 0) AS n_repeat_words,
           n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
    FROM texts LEFT JOIN covered USING (doc_id) LEFT JOIN doubled USING (doc_id)"""

NEAR_DUPLICATE_GROUPS = r"""
    WITH RECURSIVE texts AS (
        SELECT doc_id, regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+') AS words
        FROM documents),
    shingles AS (
        SELECT doc_id, unnest(words[1:-2]) || ' ' || unnest(words[2:]) AS shingle FROM texts
        UNION SELECT doc_id, words[1] FROM texts WHERE len(words) = 1),
    sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id),
    in_common AS (
        SELECT one.doc_id AS a, other.doc_id AS b, count(*) AS shared
        FROM shingles one JOIN shingles other USING (shingle) GROUP BY ALL),
    links AS (
        SELECT a, b FROM in_common JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
        WHERE 100 * shared >= 80 * (x.n + y.n - shared)),
    reach(doc_id, reached) AS (
        SELECT doc_id, doc_id FROM documents
        UNION SELECT doc_id, b FROM reach JOIN links ON a = reached)
    SELECT doc_id, coalesce(any_value(n), 0) AS n_shingles, min(reached) AS component_id,
           doc_id = min(reached) AS kept
    FROM reach LEFT JOIN sizes USING (doc_id) GROUP BY doc_id"""
