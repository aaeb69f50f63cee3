WITH al AS (
    SELECT DISTINCT ON (source_file, line_no) source_file, line_no, value FROM article_lines
), af AS (
    SELECT *, string_split(value, '<====>') AS f FROM al
), at0 AS (
    SELECT source_file, line_no, f[2] AS doc_id,
           regexp_extract_all(lower(regexp_replace(regexp_replace(f[3], '[\r\n]', ' ', 'g'), '[^A-Za-z0-9 ]', '', 'g')),
                              '[a-z0-9]+') AS toks
    FROM af WHERE len(f) >= 3 AND array_to_string(f[3:], '') <> ''
), starts AS (
    SELECT source_file, line_no, doc_id, unnest(range(1, len(toks) + 1)) AS pos, unnest(toks) AS term FROM at0
), phrases AS (
    SELECT line_no AS page_id, title,
           regexp_extract_all(lower(regexp_replace(regexp_replace(replace(title, '_', ' '), '[\r\n]', ' ', 'g'), '[^A-Za-z0-9 ]', '', 'g')),
                              '[a-z0-9]+') AS words
    FROM page_titles
), kept AS (
    SELECT DISTINCT ON (words) page_id, title, words FROM phrases WHERE len(words) > 0 ORDER BY words, page_id
)
SELECT s.doc_id, k.page_id, k.title, count(*) AS mentions
FROM starts s JOIN kept k ON k.words[1] = s.term JOIN at0 a ON a.source_file = s.source_file AND a.line_no = s.line_no
WHERE a.toks[s.pos : s.pos + len(k.words) - 1] = k.words
GROUP BY ALL
