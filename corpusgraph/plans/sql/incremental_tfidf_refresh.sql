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
),
cnt AS (
    SELECT doc_id, term, count(*) AS freq FROM terms GROUP BY doc_id, term
), nd AS (
    SELECT count(DISTINCT doc_id)::DOUBLE AS n FROM la
), idf AS (
    SELECT term, count(*) AS doc_freq, log10((SELECT n FROM nd) / count(*)) AS idf FROM cnt GROUP BY term
), tf AS (
    SELECT doc_id, term, freq, 0.5 + 0.5 * freq / max(freq) OVER (PARTITION BY doc_id) AS tf FROM cnt
), w AS (
    SELECT tf.doc_id, tf.term, tf.freq, tf.tf, idf.doc_freq, tf.tf * idf.idf AS tfidf
    FROM tf JOIN idf USING (term)
)
SELECT doc_id, term, freq, tfidf FROM w
