WITH lines AS (
    SELECT DISTINCT source_file, line_no, value, crawled_at FROM link_lines WHERE crawled_at IS NOT NULL
), usable AS (
    SELECT TRY_CAST(regexp_extract(value, '^([0-9]+): ', 1) AS BIGINT) AS src, crawled_at,
           substr(value, instr(value, ': ') + 2) AS rest
    FROM lines WHERE regexp_matches(value, '^[0-9]+: ')
), crawls AS (
    SELECT src, crawled_at, lag(crawled_at) OVER w AS before, lead(crawled_at) OVER w AS after
    FROM (SELECT DISTINCT src, crawled_at FROM usable WHERE src IS NOT NULL)
    WINDOW w AS (PARTITION BY src ORDER BY crawled_at)
), tokens AS (
    SELECT src, crawled_at, unnest(string_split_regex(rest, ' +')) AS token FROM usable WHERE src IS NOT NULL
), links AS (
    SELECT DISTINCT src, TRY_CAST(token AS BIGINT) AS dst, crawled_at
    FROM tokens WHERE regexp_matches(token, '^[0-9]+$') AND TRY_CAST(token AS BIGINT) IS NOT NULL
), marked AS (
    -- A run starts where the page's crawl before this one lacks the link.
    SELECT l.src, l.dst, l.crawled_at, c.after, CASE WHEN p.src IS NULL THEN 1 ELSE 0 END AS starts
    FROM links l JOIN crawls c ON c.src = l.src AND c.crawled_at = l.crawled_at
    LEFT JOIN links p ON p.src = l.src AND p.dst = l.dst AND p.crawled_at = c.before
), runs AS (
    SELECT *, sum(starts) OVER (PARTITION BY src, dst ORDER BY crawled_at) AS run FROM marked
)
SELECT src, dst, min(crawled_at) AS first_seen, arg_max_null(after, crawled_at) AS gone_at, count(*) AS crawls
FROM runs GROUP BY src, dst, run
