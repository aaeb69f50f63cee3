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
)
SELECT book_id, author AS author_last, author_first FROM lb
