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
),
pb_n AS (
    SELECT count(DISTINCT src)::DOUBLE AS n FROM e
), pb_w AS (
    SELECT x.src, x.dst, 1.0 / d.d AS w FROM e x JOIN (SELECT src, count(*) AS d FROM e GROUP BY src) d USING (src)
), pb(it, page_id, rank) AS (
    SELECT 0, src, 1.0 / (SELECT n FROM pb_n) FROM (SELECT DISTINCT src FROM e)
    UNION ALL
    SELECT r.it + 1, w.dst, sum(r.rank * w.w)
    FROM pb r JOIN pb_w w ON w.src = r.page_id WHERE r.it < 25 GROUP BY r.it + 1, w.dst
),
fb_n AS (
    SELECT count(DISTINCT src)::DOUBLE AS n FROM flinks
), fb_w AS (
    SELECT x.src, x.dst, 1.0 / d.d AS w FROM flinks x JOIN (SELECT src, count(*) AS d FROM flinks GROUP BY src) d USING (src)
), fb(it, page_id, rank) AS (
    SELECT 0, src, 1.0 / (SELECT n FROM fb_n) FROM (SELECT DISTINCT src FROM flinks)
    UNION ALL
    SELECT r.it + 1, w.dst, sum(r.rank * w.w)
    FROM fb r JOIN fb_w w ON w.src = r.page_id WHERE r.it < 25 GROUP BY r.it + 1, w.dst
),
vec AS (SELECT 'before' AS variant, page_id, rank FROM pb WHERE it = 25 UNION ALL SELECT 'after', page_id, rank FROM fb WHERE it = 25),
cands AS (SELECT page_id FROM topic UNION ALL SELECT page_id FROM target
), std AS (
    SELECT vv.variant, c.page_id, coalesce(v.rank, 0.0) AS rank FROM (VALUES ('before'), ('after')) vv(variant)
    CROSS JOIN cands c LEFT JOIN vec v ON v.variant = vv.variant AND v.page_id = c.page_id
)
SELECT s.variant, t.page_id AS target_id, s.rank AS target_rank,
       1 + (SELECT count(*) FROM std o WHERE o.variant = s.variant AND (round(o.rank, 14) > round(s.rank, 14) OR (round(o.rank, 14) = round(s.rank, 14) AND o.page_id < s.page_id))) AS target_place,
       (SELECT count(*) FROM cands) AS candidates
FROM std s JOIN target t ON s.page_id = t.page_id
