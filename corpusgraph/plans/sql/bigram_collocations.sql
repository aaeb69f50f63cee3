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
bt AS (
    SELECT book_id, author, year,
           regexp_extract_all('_' || lower(regexp_replace(regexp_replace(body, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
                              '[^A-Za-z \n]', '', 'g')) || '_', '[a-z_]+') AS toks
    FROM lb
), bi AS (
    SELECT book_id, author, year, unnest(range(0, len(toks) - 1)) AS pos,
           unnest(list_transform(range(1, len(toks)), lambda i: toks[i] || ' ' || toks[i + 1])) AS ngram
    FROM bt
)
SELECT w1, w2, pair_count,
       log2(pair_count * (SELECT count(*) FROM uni)::DOUBLE / (c1.c * c2.c)) AS pmi
FROM (SELECT split_part(ngram, ' ', 1) AS w1, split_part(ngram, ' ', 2) AS w2, count(*) AS pair_count
      FROM bi WHERE NOT contains(ngram, '_') GROUP BY ngram HAVING count(*) >= 5) p
JOIN (SELECT ngram AS w1, count(*) AS c FROM uni GROUP BY ngram) c1 USING (w1)
JOIN (SELECT ngram AS w2, count(*) AS c FROM uni GROUP BY ngram) c2 USING (w2)
