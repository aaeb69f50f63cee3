WITH RECURSIVE al AS (
    SELECT DISTINCT ON (source_file, line_no) source_file, line_no, value, arrived_at, edited_at FROM article_lines
), af AS (
    SELECT *, string_split(value, '<====>') AS f FROM al
), la AS (
    SELECT source_file, line_no, f[2] AS doc_id, f[1] AS title, f[3] AS text, arrived_at, edited_at
    FROM af WHERE len(f) >= 3 AND array_to_string(f[3:], '') <> ''
)
SELECT doc_id, title, text, edited_at, source_file, line_no FROM (
    SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY edited_at DESC NULLS LAST, arrived_at DESC, source_file DESC, line_no DESC) AS r FROM la)
WHERE r = 1
