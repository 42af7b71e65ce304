-- What source_divergence returns for the table documents: 30 documents per kept term, 50 terms per source.
WITH docs AS (
    SELECT row_number() OVER () AS row_id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           coalesce(text, '') AS text
    FROM documents
), words AS (
    SELECT row_id, lang, source, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM docs
), kept AS (
    SELECT lang, term FROM words GROUP BY lang, term HAVING count(DISTINCT row_id) >= 30
), counts AS (
    SELECT lang, source, term, count(*) AS n FROM words JOIN kept USING (lang, term) GROUP BY ALL
), sizes AS (
    SELECT lang, count(*) AS terms FROM kept GROUP BY lang
), sources AS (
    SELECT g.lang, g.source, coalesce(t.n, 0) AS n, s.terms
    FROM (SELECT DISTINCT lang, source FROM docs) g
    LEFT JOIN (SELECT lang, source, sum(n) AS n FROM counts GROUP BY ALL) t USING (lang, source)
    LEFT JOIN sizes s USING (lang)
), shares AS (
    SELECT lang, source, term, coalesce(c.n, 0) AS n,
           1 + (1000000000::hugeint * (coalesce(c.n, 0) + 5)) // (s.n + 5 * s.terms) AS p
    FROM sources s JOIN kept USING (lang) LEFT JOIN counts c USING (lang, source, term)
), languages AS (
    SELECT lang, term, 1 + (1000000000::hugeint * (sum(c.n) + 5)) // (any_value(t.n) + 5 * any_value(t.terms)) AS q
    FROM counts c JOIN (SELECT lang, sum(n) AS n, any_value(terms) AS terms FROM sources GROUP BY lang) t USING (lang)
    GROUP BY lang, term
), pairs AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(d.value, 0) AS value
    FROM sources a JOIN sources b ON a.lang = b.lang AND a.source <> b.source
    LEFT JOIN (
        SELECT x.lang, x.source, y.source AS item, sum(abs(x.p - y.p)) AS value
        FROM shares x JOIN shares y ON x.lang = y.lang AND x.term = y.term AND x.source <> y.source
        GROUP BY ALL
    ) d ON d.lang = a.lang AND d.source = a.source AND d.item = b.source
), marks AS (
    SELECT lang, source, 'term' AS part, term AS item, p - q AS value
    FROM shares JOIN languages USING (lang, term) WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::bigint AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::int AS rank
FROM (SELECT * FROM pairs UNION ALL SELECT * FROM marks)
QUALIFY part = 'pair' OR rank <= 50
