WITH RECURSIVE al AS (
    SELECT DISTINCT ON (source_file, line_no) source_file, line_no, value, arrived_at, edited_at FROM article_lines
), af AS (
    SELECT *, string_split(value, '<====>') AS f FROM al
), la AS (
    SELECT source_file, line_no, f[2] AS doc_id, f[1] AS title, f[3] AS text, arrived_at, edited_at
    FROM af WHERE len(f) >= 3 AND array_to_string(f[3:], '') <> ''
)
SELECT (SELECT count(DISTINCT doc_id) FROM la) AS n_docs, (SELECT count(*) FROM la) AS valid_lines,
       (SELECT count(*) FROM al) - (SELECT count(*) FROM la) AS invalid_lines
