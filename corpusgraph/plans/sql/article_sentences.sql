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
),
sp AS (
    SELECT source_file, line_no, doc_id,
           list_filter(string_split_regex(regexp_replace(text, '[\r\n]', ' ', 'g'), '\. '), lambda x: x <> '') AS pieces
    FROM la
), s0 AS (
    SELECT source_file, line_no, doc_id, unnest(range(0, len(pieces))) AS i, unnest(pieces) AS sentence FROM sp
), sents AS (
    SELECT doc_id, (row_number() OVER (PARTITION BY doc_id ORDER BY source_file, line_no, i) - 1)::INTEGER AS pos, sentence
    FROM s0
), stk0 AS (
    SELECT doc_id, pos, regexp_extract_all(lower(regexp_replace(sentence, '[^A-Za-z0-9 ]', '', 'g')), '[a-z0-9]+') AS toks
    FROM sents
), stk AS (
    SELECT doc_id, pos, unnest(range(0, len(toks))) AS k, unnest(toks) AS term FROM stk0
), stw AS (
    SELECT stk.doc_id, stk.pos, stk.k::INTEGER AS k, stk.term, w.tfidf
    FROM stk LEFT JOIN w ON stk.doc_id = w.doc_id AND stk.term = w.term
), scored AS (
    SELECT doc_id, pos, sum(x) AS score FROM (
        SELECT doc_id, pos, coalesce(tfidf, 0.0) AS x,
               row_number() OVER (PARTITION BY doc_id, pos ORDER BY coalesce(tfidf, 0.0) DESC) AS r
        FROM stw) WHERE r <= 5 GROUP BY doc_id, pos
), scores AS (
    SELECT s.doc_id, s.pos, s.sentence, c.score FROM sents s JOIN scored c USING (doc_id, pos)
)
SELECT doc_id, pos, sentence FROM sents
