WITH RECURSIVE al AS (
    SELECT DISTINCT ON (source_file, line_no) source_file, line_no, value, arrived_at, edited_at FROM article_lines
), af AS (
    SELECT *, string_split(value, '<====>') AS f FROM al
), la AS (
    SELECT source_file, line_no, f[2] AS doc_id, f[1] AS title, f[3] AS text, arrived_at, edited_at
    FROM af WHERE len(f) >= 3 AND array_to_string(f[3:], '') <> ''
),
at0 AS (
    SELECT source_file, line_no, doc_id,
           regexp_extract_all(lower(regexp_replace(regexp_replace(text, '[\r\n]', ' ', 'g'), '[^A-Za-z0-9 ]', '', 'g')),
                              '[a-z0-9]+') AS toks
    FROM la
), terms AS (
    SELECT source_file, line_no, doc_id, unnest(range(0, len(toks))) AS pos, unnest(toks) AS term FROM at0
)
SELECT source_file, line_no, pos::INTEGER AS pos, doc_id, term FROM terms
