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
nodes AS (SELECT page_id FROM titles), ne AS (
    SELECT e.src, e.dst FROM e WHERE src IN (SELECT page_id FROM nodes) AND dst IN (SELECT page_id FROM nodes)
), an_n AS (SELECT count(*)::DOUBLE AS n FROM nodes), an_w AS (
    SELECT x.src, x.dst, 1.0 / d.d AS w FROM ne x JOIN (SELECT src, count(*) AS d FROM ne GROUP BY src) d USING (src)
), an(it, page_id, rank) AS (
    SELECT 0, page_id, 1.0 / (SELECT n FROM an_n) FROM nodes
    UNION ALL
    SELECT r.it + 1, nd.page_id, (1 - 0.85) / (SELECT n FROM an_n) + 0.85 * coalesce(c.s, 0.0)
    FROM (SELECT DISTINCT it FROM an WHERE it < 25) r
    CROSS JOIN nodes nd
    LEFT JOIN (SELECT a.it, w.dst, sum(a.rank * w.w) AS s FROM an a JOIN an_w w ON w.src = a.page_id GROUP BY a.it, w.dst) c
      ON c.it = r.it AND c.dst = nd.page_id
)
SELECT page_id, rank FROM an WHERE it = 25
