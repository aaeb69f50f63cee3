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
ap AS (
    SELECT author, ngram, count(*) / sum(count(*)) OVER (PARTITION BY author) AS q FROM uni WHERE author <> '' GROUP BY author, ngram
), bp AS (
    SELECT book_id, ngram, count(*) / sum(count(*)) OVER (PARTITION BY book_id) AS p FROM uni WHERE author = '' GROUP BY book_id, ngram
), an AS (SELECT author, sqrt(sum(q * q)) AS nq FROM ap GROUP BY author
), bn AS (SELECT book_id, sqrt(sum(p * p)) AS np FROM bp GROUP BY book_id
), d AS (SELECT bp.book_id, ap.author, sum(p * q) AS dot FROM bp JOIN ap USING (ngram) GROUP BY bp.book_id, ap.author
), s AS (
    SELECT bn.book_id, an.author, coalesce(d.dot, 0) / (an.nq * bn.np) AS similarity
    FROM bn CROSS JOIN an LEFT JOIN d ON d.book_id = bn.book_id AND d.author = an.author
)
SELECT book_id, author, similarity FROM (
    SELECT *, row_number() OVER (PARTITION BY book_id ORDER BY round(similarity, 12) DESC, author) AS r FROM s)
WHERE r = 1
