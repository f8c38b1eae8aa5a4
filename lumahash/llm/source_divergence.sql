-- How the sources of each language differ in the words they use, over `documents`.
WITH texts AS (
    SELECT row_number() OVER () AS id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), words AS (
    SELECT id, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM texts
), kept AS (
    SELECT lang, term FROM words GROUP BY lang, term HAVING count(DISTINCT id) >= 30
), sizes AS (
    SELECT lang, count(*) AS v FROM kept GROUP BY lang
), sources AS (
    SELECT DISTINCT lang, source FROM texts
), uses AS (
    SELECT lang, source, term, count(*) AS c FROM words SEMI JOIN kept USING (lang, term) GROUP BY lang, source, term
), grid AS (
    SELECT s.lang, s.source, k.term, coalesce(u.c, 0) AS c
    FROM sources s JOIN kept k USING (lang) LEFT JOIN uses u ON u.lang = s.lang AND u.source = s.source AND u.term = k.term
), own AS (
    SELECT lang, source, term, c,
           1 + (1000000000::HUGEINT * (c + 5)) // (sum(c) OVER (PARTITION BY lang, source) + 5 * v)::HUGEINT AS p
    FROM grid JOIN sizes USING (lang)
), overall AS (
    SELECT lang, term, 1 + (1000000000::HUGEINT * (c + 5)) // (sum(c) OVER (PARTITION BY lang) + 5 * v)::HUGEINT AS q
    FROM (SELECT lang, term, sum(c)::HUGEINT AS c FROM uses GROUP BY lang, term) JOIN sizes USING (lang)
), sums AS (
    SELECT a.lang, a.source, b.source AS item, sum(abs(a.p - b.p)) AS value
    FROM own a JOIN own b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source GROUP BY ALL
), listed AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(value, 0) AS value
    FROM sources a JOIN sources b ON a.lang = b.lang AND a.source <> b.source
    LEFT JOIN sums ON sums.lang = a.lang AND sums.source = a.source AND sums.item = b.source
    UNION ALL
    SELECT lang, source, 'term', term, p - q FROM own JOIN overall USING (lang, term) WHERE c > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INTEGER AS rank
FROM listed QUALIFY part = 'pair' OR rank <= 50
