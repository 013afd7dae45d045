"""DuckDB reference queries that define the expected results of some Spark queries, independently of the Spark code."""

QUALITY_LEDGER_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
        string_split(coalesce(text, ''), chr(10)) AS lines
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT *, lead(word, 1) OVER in_text AS second, lead(word, 2) OVER in_text AS third
    FROM words WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
), repeats AS (
    SELECT doc_id, word, place, count(*) OVER (PARTITION BY doc_id, word) AS uses,
        third IS NOT NULL AND count(*) OVER (PARTITION BY doc_id, word, second, third) > 1 AS starts_repeat
    FROM windows
), covered AS (
    SELECT *, bool_or(starts_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 2 PRECEDING) AS in_repeat
    FROM repeats
), of_words AS (
    SELECT doc_id,
        count(word) AS n_words,
        coalesce(sum(length(word)), 0)::BIGINT AS word_chars,
        coalesce(sum(len(regexp_extract_all(word, '[#*$%&|<>]'))), 0)::BIGINT AS n_symbols,
        count(*) FILTER (in_repeat) AS n_repeat_words,
        count(*) FILTER (regexp_matches(word, '\pL')) AS n_letter_words,
        count(*) FILTER (regexp_matches(word, '\p{Lu}') AND NOT regexp_matches(word, '\p{Ll}')) AS n_upper_words,
        coalesce(max(uses), 0) AS top_word_count
    FROM split LEFT JOIN covered USING (doc_id) GROUP BY doc_id
), lines AS (
    SELECT doc_id, line, count(*) AS n FROM (SELECT doc_id, unnest(lines) AS line FROM split)
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]') GROUP BY ALL
), of_lines AS (
    SELECT doc_id,
        coalesce(sum(n), 0) AS n_lines,
        coalesce(sum(n - 1), 0)::BIGINT AS n_dup_lines,
        coalesce(sum(n * length(line)), 0) AS line_chars,
        coalesce(sum((n - 1) * length(line)), 0) AS dup_line_chars,
        coalesce(sum(n) FILTER (regexp_matches(line, '^[\x20\x09-\x0D]*[-*•‣◦▪]')), 0) AS n_bullet_lines,
        coalesce(sum(n) FILTER (regexp_matches(line, '(\.\.\.|…)[\x20\x09-\x0D]*$')), 0) AS n_ellipsis_lines
    FROM split LEFT JOIN lines USING (doc_id) GROUP BY doc_id
), ledger AS (
    SELECT *, (
        (n_words < 50)::INT
        + 2 * (2 * n_repeat_words > n_words)::INT
        + 4 * (word_chars NOT BETWEEN 2 * n_words AND 15 * n_words)::INT
        + 8 * (10 * n_symbols > n_words)::INT
        + 16 * (10 * n_letter_words < 7 * n_words)::INT
        + 32 * (2 * n_upper_words > n_words)::INT
        + 64 * (10 * top_word_count > 3 * n_words)::INT
        + 128 * (10 * n_dup_lines > 3 * n_lines AND 10 * dup_line_chars > 3 * line_chars)::INT
        + 256 * (n_lines > 2 AND 10 * n_bullet_lines > 9 * n_lines)::INT
        + 512 * (n_lines > 2 AND 10 * n_ellipsis_lines > 3 * n_lines)::INT
    )::BIGINT AS failure_bits
    FROM of_words JOIN of_lines USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    failure_bits & 3 > 0 AS base_failed,
    failure_bits IN (0, 256, 512) AS kept,
    failure_bits,
    2 AS policy_version
FROM ledger
"""

EMBEDDING_DUPLICATES_SQL = """
WITH RECURSIVE usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x <> 0]) > 0
), links AS (
    SELECT one.vec_id, other.vec_id AS partner FROM usable AS one JOIN usable AS other ON one.vec_id <> other.vec_id
    WHERE list_cosine_similarity(one.vector, other.vector) >= 0.95
), reached (vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT reached.vec_id, partner FROM reached JOIN links ON links.vec_id = reached.other
)
SELECT vec_id,
    (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
    min(other) AS component_id,
    vec_id = min(other) AS kept
FROM reached GROUP BY vec_id
"""

BENCHMARK_SEARCH_SQL = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark UNION ALL SELECT false, doc_id, text FROM documents
), terms AS (
    SELECT is_item, id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
), counted AS (
    SELECT is_item, id, term, count(*) AS tf FROM terms GROUP BY ALL
), corpus AS (
    SELECT count(DISTINCT id) AS n_documents, sum(tf)::BIGINT AS n_terms FROM counted WHERE NOT is_item
), postings AS (
    SELECT id AS doc_id, term, tf,
        floor(1000 * ln((2 * n_documents + 2) / (2 * count(*) OVER (PARTITION BY term) + 1)))::BIGINT AS w,
        25 + (75 * (sum(tf) OVER (PARTITION BY id))::BIGINT * n_documents) // n_terms AS m
    FROM counted, corpus WHERE NOT is_item
), scores AS (
    SELECT asked.id AS item_id, doc_id,
        sum(asked.tf * w * ((1000000000 * postings.tf) // (1000 * postings.tf + 8 * m)))::BIGINT AS score
    FROM counted AS asked JOIN postings USING (term) WHERE is_item GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""
