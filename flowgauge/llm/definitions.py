"""Reference implementations of three named jobs in plain DuckDB SQL, used to validate their output.

The queries read views named after the corpus tables. They compare words and lines directly,
whereas the Spark jobs use hashes, fingerprints and indexes, and are written for clarity, not scale.
"""

LINE_DEDUP_SQL = r"""
WITH lines AS (
    SELECT doc_id, text, unnest(parts) AS line, generate_subscripts(parts, 1) - 1 AS number
    FROM (SELECT DISTINCT doc_id, text, split(coalesce(text, ''), chr(10)) AS parts FROM documents)
), filled AS (
    SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS trimmed,
        len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS size
    FROM lines
    WHERE trimmed <> ''
), ahead AS (
    SELECT doc_id, text, number, list(trimmed) OVER three AS members,
        list(number) OVER three AS numbers, list(size) OVER three AS sizes
    FROM filled
    WINDOW three AS (
        PARTITION BY doc_id, text ORDER BY number ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING
    )
), runs AS (
    SELECT doc_id, text, number, members[1:width] AS run, numbers[width] AS reach
    FROM ahead, range(1, 4) AS widths(width)
    WHERE len(members) >= width AND (width = 3 OR list_sum(sizes[1:width]) >= 50)
), later AS (
    FROM runs
    QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id NULLS LAST, number) > 1
), marked AS (
    SELECT doc_id, text, number, any_value(line) AS line,
        count(trimmed) AS counts, count(run) > 0 AS removed
    FROM (
        FROM lines
        UNION ALL BY NAME FROM filled
        UNION ALL BY NAME SELECT doc_id, text, run, unnest(range(later.number, reach + 1)) AS number
        FROM later
    )
    GROUP BY ALL
), results AS (
    SELECT doc_id, text,
        coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT removed), '') AS remaining,
        sum(counts)::BIGINT AS n_lines,
        coalesce(list(number::INTEGER ORDER BY number) FILTER (removed), []) AS removed_lines
    FROM marked
    GROUP BY ALL
)
SELECT d.doc_id, if(d.text IS NULL, NULL, remaining) AS text,
    n_lines, len(removed_lines) AS n_removed, removed_lines
FROM documents d
JOIN results r ON d.doc_id IS NOT DISTINCT FROM r.doc_id AND d.text IS NOT DISTINCT FROM r.text
"""

QUALITY_VERDICTS_SQL = r"""
WITH pages AS MATERIALIZED (
    SELECT row_number() OVER () AS page, doc_id, source,
        dense_rank() OVER (ORDER BY text) AS wording,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
        len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
        split(text, chr(10)) AS parts
    FROM documents
), windows AS (
    SELECT page, place, list(word) OVER (
        PARTITION BY page ORDER BY place ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING
    ) AS members
    FROM (SELECT page, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM pages)
), repeats AS (
    SELECT page, count(DISTINCT place + step) AS repeated
    FROM (
        FROM windows WHERE len(members) = 3 QUALIFY count(*) OVER (PARTITION BY page, members) > 1
    ), range(3) AS steps(step)
    GROUP BY page
), lines AS (
    SELECT *, regexp_extract_all(line, '[^\x20\x09-\x0D]+') AS words,
        regexp_replace(lower(array_to_string(words, ' ')), '[0-9]+', '0', 'g') AS normalised
    FROM (SELECT page, source, wording, unnest(parts) AS line FROM pages)
    WHERE len(words) > 0
), judged AS (
    SELECT page, line, len(words) AS size,
        count(DISTINCT wording) OVER (PARTITION BY source, normalised)
            > least(200, greatest(4, count(DISTINCT wording) OVER (PARTITION BY source) / 200))
            AS removed
    FROM lines
), totals AS (
    SELECT page, count(*) - count(DISTINCT line) AS doubled,
        count(*) FILTER (removed) AS lost_lines, sum(size) FILTER (removed)::BIGINT AS lost_words
    FROM judged
    GROUP BY page
)
SELECT doc_id, len(words) AS n_words, coalesce(len(array_to_string(words, '')), 0) AS word_chars,
    n_symbols, coalesce(doubled, 0) AS n_dup_lines, coalesce(repeated, 0) AS n_repeat_words,
    n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
    NOT base_failed AND coalesce(lost_words, 0) <= least(n_words / 2, n_words - 50) AS kept,
    coalesce(lost_lines, 0) AS n_removed_lines, coalesce(lost_words, 0) AS n_removed_words
FROM pages LEFT JOIN repeats USING (page) LEFT JOIN totals USING (page)
"""

BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS text_no, is_item, doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT false AS is_item, doc_id, text FROM documents
        UNION ALL BY NAME SELECT true AS is_item, item_id::VARCHAR AS item_id, text FROM benchmark
    )
), windows AS MATERIALIZED (
    SELECT *, list(word) OVER (
        PARTITION BY text_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING
    ) AS ahead
    FROM (
        SELECT text_no, is_item, item_id,
            unnest(words) AS word, generate_subscripts(words, 1) AS place
        FROM texts
    )
), phrases AS (
    SELECT item_id, ahead AS phrase FROM windows WHERE is_item AND (place = 1 OR len(ahead) = 10)
), occurrences AS (
    SELECT text_no, phrases.item_id, unnest(range(place, place + width)) AS hit
    FROM windows, (SELECT DISTINCT len(phrase) AS width FROM phrases), phrases
    WHERE NOT is_item AND len(ahead) >= width AND ahead[1:width] = phrase
), found AS (
    SELECT text_no, count(DISTINCT hit) AS hits, count(DISTINCT item_id) AS items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS listed
    FROM occurrences
    GROUP BY text_no
)
SELECT doc_id, len(words) AS n_words, coalesce(hits, 0) AS n_hit, coalesce(items, 0) AS n_items,
    sha256(coalesce(listed, '')) AS items_sha256, n_hit > 0 AS contaminated
FROM texts LEFT JOIN found USING (text_no)
WHERE NOT is_item
"""
