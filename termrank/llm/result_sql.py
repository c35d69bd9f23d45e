"""SQL statements of results, for DuckDB over the same tables; the tests compare queries with them."""

#: Distances between sources, and the terms that each source uses more than its language.
SOURCE_DIVERGENCE = r"""
WITH docs AS (
  SELECT coalesce(text, '') AS text, coalesce(lang, '') AS lang, coalesce(source, '') AS source FROM documents),
words AS (
  SELECT lang, source, row_number() OVER () AS doc,
         regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                            '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
  FROM docs),
tokens AS (SELECT lang, source, doc, unnest(terms) AS term FROM words),
vocabulary AS (SELECT lang, term FROM tokens GROUP BY lang, term HAVING count(DISTINCT doc) >= 30),
sizes AS (SELECT lang, count(*) AS v FROM vocabulary GROUP BY lang),
counts AS (SELECT lang, source, term, count(*) AS n FROM tokens JOIN vocabulary USING (lang, term) GROUP BY ALL),
groups AS (SELECT DISTINCT lang, source FROM docs),
totals AS (
  SELECT lang, source, coalesce((SELECT sum(n) FROM counts c WHERE c.lang = g.lang AND c.source = g.source), 0) AS total FROM groups g),
shares AS (
  SELECT t.lang, t.source, term, coalesce(c.n, 0) AS n,
         1 + 1000000000::HUGEINT * (coalesce(c.n, 0) + 5) // (total + 5 * v) AS p
  FROM totals t JOIN vocabulary USING (lang) JOIN sizes USING (lang) LEFT JOIN counts c USING (lang, source, term)),
langs AS (
  SELECT lang, term, 1 + 1000000000::HUGEINT * (sum(n) + 5) // (sum(sum(n)) OVER (PARTITION BY lang) + 5 * v) AS q
  FROM shares JOIN sizes USING (lang) GROUP BY lang, term, v),
pairs AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item,
         coalesce((SELECT sum(abs(x.p - y.p)) FROM shares x JOIN shares y USING (lang, term)
                   WHERE x.lang = a.lang AND x.source = a.source AND y.source = b.source), 0) AS value
  FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source),
terms AS (
  SELECT lang, source, 'term' AS part, term AS item, p - q AS value
  FROM shares JOIN langs USING (lang, term) WHERE n > 0 AND p > q),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS rank
  FROM (SELECT * FROM pairs UNION ALL SELECT * FROM terms))
SELECT lang, source, part, item, value::BIGINT AS value, rank::INTEGER AS rank
FROM ranked WHERE part = 'pair' OR rank <= 50
"""
