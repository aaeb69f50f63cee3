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
pr_n AS (
    SELECT count(DISTINCT src)::DOUBLE AS n FROM e
), pr_w AS (
    SELECT x.src, x.dst, 1.0 / d.d AS w FROM e x JOIN (SELECT src, count(*) AS d FROM e GROUP BY src) d USING (src)
), pr(it, page_id, rank) AS (
    SELECT 0, src, 1.0 / (SELECT n FROM pr_n) FROM (SELECT DISTINCT src FROM e)
    UNION ALL
    SELECT r.it + 1, w.dst, sum(r.rank * w.w)
    FROM pr r JOIN pr_w w ON w.src = r.page_id WHERE r.it < 25 GROUP BY r.it + 1, w.dst
)
SELECT page_id, rank FROM pr WHERE it = 25
