WITH RECURSIVE lb0 AS (
    SELECT path AS book_id, modified_at, instr(raw, ' ***') AS mpos, raw FROM books
), lb1 AS (
    SELECT book_id, modified_at, substr(raw, 1, mpos - 1) AS header, substr(raw, mpos + 4) AS body
    FROM lb0 WHERE mpos > 0
), lb2 AS (
    SELECT *, trim(regexp_extract(header, 'Author: ([^\r\n]*)', 1), ' ') AS name,
           regexp_extract(header, 'Release Date: ([^\r\n]*)', 1) AS dline
    FROM lb1
), lb AS (
    SELECT book_id, modified_at, header, body,
           string_split(name, ' ')[-1] AS author,
           string_split(name, ' ')[1] AS author_first,
           CASE WHEN regexp_extract(dline, '([0-9]{4})', 1) <> ''
                THEN regexp_extract(dline, '([0-9]{4})', 1) ELSE dline END AS year
    FROM lb2
),
ut AS (
    SELECT book_id, author, year,
           regexp_extract_all(lower(regexp_replace(body, '[^A-Za-z \n]', '', 'g')), '[a-z]+') AS toks
    FROM lb
), uni AS (
    SELECT book_id, author, year, unnest(range(0, len(toks))) AS pos, unnest(toks) AS ngram FROM ut
),
a1 AS (
    SELECT ngram, year, count(*) AS occurrences, count(DISTINCT book_id) AS volumes FROM uni GROUP BY ngram, year
)
SELECT year, place, ngram, weight FROM (
    SELECT year, ngram, weight, row_number() OVER (PARTITION BY year ORDER BY weight DESC, ngram) AS place FROM (
        SELECT year, ngram,
               (0.5 + 0.5 * occurrences / max(occurrences) OVER (PARTITION BY year))
               * log10((SELECT count(DISTINCT year) FROM a1)::DOUBLE / count(*) OVER (PARTITION BY ngram)) AS weight
        FROM a1))
WHERE place <= 10
