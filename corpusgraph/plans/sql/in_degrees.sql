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
)
SELECT dst, count(*) AS in_degree, count(DISTINCT src) AS distinct_sources FROM e GROUP BY dst
