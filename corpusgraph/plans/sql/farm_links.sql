WITH RECURSIVE ll AS (
    SELECT DISTINCT ON (source_file, line_no) source_file, line_no, value, crawled_at FROM link_lines
), lp AS (
    SELECT source_file, line_no, crawled_at,
           CASE WHEN instr(value, ': ') > 0 AND regexp_matches(substr(value, 1, instr(value, ': ') - 1), '^[0-9]+$')
                THEN TRY_CAST(substr(value, 1, instr(value, ': ') - 1) AS BIGINT) END AS src,
           substr(value, instr(value, ': ') + 2) AS rest
    FROM ll
), le0 AS (
    SELECT source_file, line_no, src, unnest(string_split_regex(rest, ' +')) AS tok FROM lp WHERE src IS NOT NULL
), le AS (
    SELECT source_file, line_no, src, TRY_CAST(tok AS BIGINT) AS dst FROM le0
    WHERE regexp_matches(tok, '^[0-9]+$') AND TRY_CAST(tok AS BIGINT) IS NOT NULL
), e AS (
    SELECT src, dst FROM le
), titles AS (
    SELECT line_no::BIGINT AS page_id, title FROM page_titles
),
tsearch AS (
    SELECT page_id, title FROM titles
    WHERE instr(translate(title, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), 'surfing') > 0
), target AS (
    SELECT page_id, title FROM titles WHERE title = 'Quillmere_Highlands_Park' ORDER BY page_id LIMIT 1
), topic AS (
    SELECT page_id, title FROM tsearch WHERE page_id NOT IN (SELECT page_id FROM target)
), fstart AS (
    SELECT greatest((SELECT max(page_id) FROM titles), (SELECT max(src) FROM e), (SELECT max(dst) FROM e)) + 2 AS f
), farm AS (
    SELECT (SELECT f FROM fstart) + i AS page_id FROM range(0, 2 * (SELECT count(*) FROM topic)) t(i)
), fpages AS (
    SELECT page_id, title, 'topic' AS role FROM topic
    UNION ALL SELECT page_id, title, 'target' FROM target
    UNION ALL SELECT page_id, 'fake ' || page_id::VARCHAR, 'farm' FROM farm
), sub AS (
    SELECT src, dst FROM e WHERE src IN (SELECT page_id FROM topic)
), flinks AS (
    SELECT src, dst FROM sub
    UNION ALL SELECT DISTINCT src, (SELECT page_id FROM target) FROM sub
    UNION ALL SELECT page_id, (SELECT page_id FROM target) FROM farm
    UNION ALL SELECT (SELECT page_id FROM target), page_id FROM farm
)
SELECT src, dst FROM flinks
