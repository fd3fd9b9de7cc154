WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), uses AS MATERIALIZED (
    SELECT doc, lang, source,
        unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM docs
), lang_shares AS (
    SELECT lang, term,
        1 + 1000000000::HUGEINT * (count(*) + 1) // sum(count(*) + 1) OVER (PARTITION BY lang) AS q
    FROM uses
    GROUP BY lang, term
    HAVING count(DISTINCT doc) >= 3
), counts AS (
    SELECT lang, source, term, q, count(doc) AS n
    FROM (SELECT DISTINCT lang, source FROM docs)
    JOIN lang_shares USING (lang)
    LEFT JOIN uses USING (lang, source, term)
    GROUP BY ALL
), shares AS MATERIALIZED (
    SELECT *, 1 + 1000000000::HUGEINT * (n + 1) // sum(n + 1) OVER (PARTITION BY lang, source) AS p
    FROM counts
), pair_sums AS (
    SELECT lang, own.source, other.source AS item,
        sum((own.p - other.p) * (own.p - other.p) // other.p) AS value
    FROM shares own JOIN shares other USING (lang, term)
    GROUP BY ALL
), items AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0) AS value
    FROM (SELECT DISTINCT lang, source FROM docs)
    JOIN (SELECT DISTINCT lang, source AS item FROM docs) USING (lang)
    LEFT JOIN pair_sums USING (lang, source, item)
    WHERE item <> source
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM shares WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
    (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank
FROM items
QUALIFY part = 'pair' OR rank <= 200
