"""Independent SQL statements of what several queries return, for DuckDB over the same tables.

Each constant is a complete query over tables registered under their own names (``reviews``,
``stop_lines``, ``review_lines``, ``count_lines``, ``report_lines``). Tests run them in DuckDB and
compare the rows with the Spark jobs. They share the building blocks below.
"""

# Unicode White_Space characters, as an RE2 character class.
_WS = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _strip(expr: str) -> str:
    return rf"regexp_replace({expr}, '\A{_WS}+|{_WS}+\z', '', 'g')"


STOP_DEFAULT = f"""stop AS (
  SELECT DISTINCT {_strip('value')} AS term FROM stop_lines
  WHERE list_name = 'default' AND {_strip('value')} <> ''
)"""

STOP_DEFAULT_AND_PRODUCTS = f"""stop AS (
  SELECT DISTINCT {_strip('value')} AS term FROM stop_lines
  WHERE list_name IN ('default', 'products') AND {_strip('value')} <> ''
)"""

_TOKENS = "list_transform(regexp_extract_all(text, '[A-Za-z]+'), lambda t: lower(t))"

CORPUS = """corpus AS (
  SELECT review_id, coalesce(category, '') AS category, coalesce(review_text, '') AS text
  FROM reviews
)"""


def _doc_pairs(min_length: int = 1) -> str:
    length = f" AND length(term) >= {min_length}" if min_length > 1 else ""
    return f"""doc_terms AS (
  SELECT category, unnest(list_distinct({_TOKENS})) AS term FROM corpus
),
doc_pairs AS (
  SELECT category, term, count(*) AS a FROM doc_terms
  WHERE term NOT IN (SELECT term FROM stop){length}
  GROUP BY category, term
)"""


OCC_PAIRS = f"""occ_terms AS (
  SELECT category, unnest({_TOKENS}) AS term FROM corpus
),
occ_pairs AS (
  SELECT category, term, count(*) AS a FROM occ_terms
  WHERE term NOT IN (SELECT term FROM stop)
  GROUP BY category, term
)"""


def _cells(pairs: str, sizes: str, n: str = "(SELECT count(*) FROM corpus)") -> str:
    return f"""abc AS (
  SELECT p.category, p.term, p.a,
         CAST(sum(p.a) OVER (PARTITION BY p.term) - p.a AS BIGINT) AS b,
         CAST(s.m - p.a AS BIGINT) AS c,
         CAST({n} AS BIGINT) AS n
  FROM {pairs} p JOIN {sizes} s USING (category)
),
cells AS (SELECT category, term, a, b, c, n - a - b - c AS d, n FROM abc)"""


DOC_SIZES = """doc_sizes AS (SELECT category, count(*) AS m FROM corpus GROUP BY category)"""
OCC_SIZES = """occ_sizes AS (SELECT category, sum(a) AS m FROM occ_pairs GROUP BY category)"""

SCORES = """parts AS (
  SELECT *, CAST(CAST(a AS HUGEINT) * d - CAST(b AS HUGEINT) * c AS DOUBLE) AS x,
         CAST(a + b AS DOUBLE) * (a + c) * (b + d) * (c + d) AS den
  FROM cells
),
scores AS (
  SELECT category, term, CASE WHEN x = 0 OR den = 0 THEN 0.0 ELSE n * x * x / den END AS chi2
  FROM parts
)"""


def _ranked(k: int) -> str:
    return f"""ranked AS (
  SELECT category, CAST(row_number() OVER (PARTITION BY category ORDER BY chi2 DESC, term) AS INTEGER) AS rank,
         term, chi2
  FROM scores
  QUALIFY rank <= {k}
)"""


def _with(*parts: str) -> str:
    return "WITH " + ",\n".join(parts) + "\n"


_DOC_BASE = (STOP_DEFAULT, CORPUS, _doc_pairs(), DOC_SIZES, _cells("doc_pairs", "doc_sizes"))
_OCC_BASE = (STOP_DEFAULT, CORPUS, OCC_PAIRS, OCC_SIZES, _cells("occ_pairs", "occ_sizes"))

COUNT_REVIEWS = "SELECT CAST(count(*) AS BIGINT) AS n FROM reviews"

PROJECT_CORPUS = _with(CORPUS) + "SELECT review_id, category, text FROM corpus"

TOKENIZE_REVIEWS = _with(CORPUS) + f"SELECT review_id, category, {_TOKENS} AS tokens FROM corpus"

KEPT_TERMS = _with(STOP_DEFAULT, CORPUS) + f"""
, toks AS (SELECT review_id, category, {_TOKENS} AS tokens FROM corpus),
pos_terms AS (
  SELECT review_id, category, CAST(generate_subscripts(tokens, 1) - 1 AS INTEGER) AS pos,
         unnest(tokens) AS term
  FROM toks
)
SELECT review_id, category, pos, term FROM pos_terms WHERE term NOT IN (SELECT term FROM stop)"""

LOAD_STOP_LIST = f"""SELECT DISTINCT list_name, {_strip('value')} AS term FROM stop_lines
WHERE {_strip('value')} <> ''"""

TERM_COUNTS = _with(STOP_DEFAULT, CORPUS, OCC_PAIRS) + "SELECT category, term, CAST(a AS BIGINT) AS a FROM occ_pairs"

DOCUMENT_FREQUENCY = _with(STOP_DEFAULT, CORPUS, _doc_pairs()) + (
    "SELECT category, term, CAST(a AS BIGINT) AS a FROM doc_pairs"
)

CATEGORY_TOTALS = _with(STOP_DEFAULT, CORPUS, OCC_PAIRS, DOC_SIZES, OCC_SIZES) + """
SELECT d.category, CAST(d.m AS BIGINT) AS docs, CAST(coalesce(o.m, 0) AS BIGINT) AS tokens
FROM doc_sizes d LEFT JOIN occ_sizes o USING (category)"""

CATEGORY_PROFILE = _with(STOP_DEFAULT, CORPUS, _doc_pairs()) + """
SELECT category, term, CAST(a AS BIGINT) AS a,
       CAST(sum(a) OVER (PARTITION BY term) - a AS BIGINT) AS b
FROM doc_pairs"""

CATEGORY_PROFILE_OCCURRENCE = _with(STOP_DEFAULT, CORPUS, OCC_PAIRS) + """
SELECT category, term, CAST(a AS BIGINT) AS a,
       CAST(sum(a) OVER (PARTITION BY term) - a AS BIGINT) AS b
FROM occ_pairs"""

CONTINGENCY_TABLE = _with(*_DOC_BASE) + "SELECT category, term, a, b, c, d, n FROM cells"

CONTINGENCY_TABLE_OCCURRENCE = _with(*_OCC_BASE) + "SELECT category, term, a, b, c, d, n FROM cells"

CONTINGENCY_TABLE_SUPPLIED_N = _with(
    STOP_DEFAULT, CORPUS, _doc_pairs(), DOC_SIZES, _cells("doc_pairs", "doc_sizes", n="1000000")
) + "SELECT category, term, a, b, c, d, n FROM cells"

CHI_SQUARE_SCORES = _with(*_DOC_BASE, SCORES) + "SELECT category, term, chi2 FROM scores"

CHI_SQUARE_SCORES_OCCURRENCE = _with(*_OCC_BASE, SCORES) + "SELECT category, term, chi2 FROM scores"

TOP_TERMS = _with(*_DOC_BASE, SCORES, _ranked(75)) + "SELECT category, rank, term, chi2 FROM ranked"

TOP_TERMS_OCCURRENCE = _with(*_OCC_BASE, SCORES, _ranked(75)) + (
    "SELECT category, rank, term, chi2 FROM ranked"
)

TOP_TERMS_MIN_LENGTH = _with(
    STOP_DEFAULT, CORPUS, _doc_pairs(2), DOC_SIZES, _cells("doc_pairs", "doc_sizes"), SCORES, _ranked(75)
) + "SELECT category, rank, term, chi2 FROM ranked"

TOP_TERMS_CUSTOM_STOP_LIST = _with(
    STOP_DEFAULT_AND_PRODUCTS, CORPUS, _doc_pairs(), DOC_SIZES, _cells("doc_pairs", "doc_sizes"),
    SCORES, _ranked(75),
) + "SELECT category, rank, term, chi2 FROM ranked"

TERM_POSTINGS = _with(STOP_DEFAULT, CORPUS, _doc_pairs()) + """
SELECT term,
       list(struct_pack(category := category, a := CAST(a AS BIGINT)) ORDER BY category) AS postings,
       CAST(sum(a) AS BIGINT) AS df
FROM doc_pairs GROUP BY term"""

GLOBAL_TERM_TOTALS = _with(STOP_DEFAULT, CORPUS, _doc_pairs(), OCC_PAIRS) + """
SELECT d.term, CAST(d.docs AS BIGINT) AS docs, CAST(o.occ AS BIGINT) AS occurrences,
       CAST(d.cats AS BIGINT) AS categories
FROM (SELECT term, sum(a) AS docs, count(*) AS cats FROM doc_pairs GROUP BY term) d
JOIN (SELECT term, sum(a) AS occ FROM occ_pairs GROUP BY term) o USING (term)"""

SELECTED_VOCABULARY = _with(*_DOC_BASE, SCORES, _ranked(75)) + (
    "SELECT term, CAST(count(DISTINCT category) AS BIGINT) AS categories FROM ranked GROUP BY term"
)

DICTIONARY_LINE = _with(*_DOC_BASE, SCORES, _ranked(75)) + """
SELECT string_agg(term, ', ' ORDER BY term) AS line
FROM (SELECT DISTINCT term FROM ranked) HAVING count(*) > 0"""

_TWO_DECIMALS = "printf('%.2f', floor(chi2 * 100 + 0.5) / 100 + 0.0)"

FORMAT_REPORT = _with(*_DOC_BASE, SCORES, _ranked(75)) + f"""
SELECT category,
       '<' || category || '>' || string_agg(' ' || term || ':' || {_TWO_DECIMALS}, '' ORDER BY rank) AS line
FROM ranked GROUP BY category"""

TERM_REPORT_JOB = _with(*_DOC_BASE, SCORES, _ranked(75)) + f"""
SELECT 0 AS section, category,
       '<' || category || '>' || string_agg(' ' || term || ':' || {_TWO_DECIMALS}, '' ORDER BY rank) AS line
FROM ranked GROUP BY category
UNION ALL
SELECT 1 AS section, NULL AS category, string_agg(term, ', ' ORDER BY term) AS line
FROM (SELECT DISTINCT term FROM ranked) HAVING count(*) > 0"""

SELECTED_TERM_OVERLAP = _with(*_DOC_BASE, SCORES, _ranked(75)) + """
, sel AS (SELECT DISTINCT category AS cat, term FROM ranked),
sizes AS (SELECT cat, count(*) AS size FROM sel GROUP BY cat),
shared AS (
  SELECT x.cat AS cat_a, y.cat AS cat_b, count(*) AS shared
  FROM sel x JOIN sel y ON x.term = y.term AND x.cat < y.cat GROUP BY 1, 2
)
SELECT cat_a, cat_b, CAST(shared AS BIGINT) AS shared,
       shared / (sa.size + sb.size - shared) AS jaccard
FROM shared JOIN sizes sa ON sa.cat = cat_a JOIN sizes sb ON sb.cat = cat_b"""

_BLANK = f"{_strip('value')} = ''"

QUARANTINE_REVIEW_LINES = f"""
SELECT line_id, file_name, line_no, status,
       CASE WHEN status = 'ok' THEN coalesce(
         CASE WHEN json_type(value, '$.category') = 'VARCHAR' THEN json_extract_string(value, '$.category')
              WHEN json_type(value, '$.category') = 'NULL' THEN NULL
              ELSE CAST(json_extract(value, '$.category') AS VARCHAR) END, '') END AS category,
       CASE WHEN status = 'ok' THEN coalesce(
         CASE WHEN json_type(value, '$.reviewText') = 'VARCHAR' THEN json_extract_string(value, '$.reviewText')
              WHEN json_type(value, '$.reviewText') = 'NULL' THEN NULL
              ELSE CAST(json_extract(value, '$.reviewText') AS VARCHAR) END, '') END AS text
FROM (
  SELECT *, CASE WHEN {_BLANK} THEN 'blank'
                 WHEN try(json_type(value)) = 'OBJECT' THEN 'ok'
                 ELSE 'malformed' END AS status
  FROM review_lines
)"""

SCAN_REVIEW_LINES = "SELECT file_name, line_no, value FROM review_lines"

LOAD_CORPUS_SIZE = f"""
WITH parts AS (
  SELECT file_name,
         CASE WHEN strpos(value, chr(9)) > 0
              THEN {_strip("substr(value, 1, strpos(value, chr(9)) - 1)")} END AS key,
         {_strip("substr(value, strpos(value, chr(9)) + 1)")} AS num
  FROM count_lines
),
per_file AS (
  SELECT file_name,
         count(*) FILTER (WHERE key = 'null') AS size_lines,
         max(CASE WHEN key = 'null' AND regexp_matches(num, '^[+-]?[0-9]+$') THEN try_cast(num AS BIGINT) END) AS number
  FROM parts GROUP BY file_name
)
SELECT file_name, CASE WHEN size_lines = 1 AND number IS NOT NULL THEN number END AS n,
       size_lines = 1 AND number IS NOT NULL AS valid
FROM per_file"""

DROP_BLANK_REPORT_LINES = f"""
SELECT run_id, line_no, {_strip('value')} AS line FROM report_lines WHERE NOT ({_BLANK})"""

_PAIR = r"^[^:]+:[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

_REPORT_LINES = f"""cleaned AS (
  SELECT run_id, line_no, {_strip('value')} AS line FROM report_lines WHERE NOT ({_BLANK})
),
split_lines AS (
  SELECT run_id, line_no, line,
         CASE WHEN strpos(line, ' ') > 0 THEN substr(line, 1, strpos(line, ' ') - 1) END AS label,
         CASE WHEN strpos(line, ' ') > 0 THEN string_split(substr(line, strpos(line, ' ') + 1), ' ') END AS pairs
  FROM cleaned
),
classified AS (
  SELECT *, coalesce(label LIKE '<%>' AND length(label) >= 2
                     AND list_bool_and(list_transform(pairs, lambda p: regexp_matches(p, '{_PAIR}'))), false) AS valid,
         substr(label, 2, length(label) - 2) AS category
  FROM split_lines
)"""

PARSE_REPORT = _with(_REPORT_LINES) + """
, latest AS (
  SELECT * FROM classified WHERE valid
  QUALIFY row_number() OVER (PARTITION BY run_id, category ORDER BY line_no DESC) = 1
),
exploded AS (
  SELECT run_id, category, unnest(generate_series(1, len(pairs))) AS pos, unnest(pairs) AS pair FROM latest
),
terms AS (
  SELECT run_id, category, pos, split_part(pair, ':', 1) AS term, CAST(split_part(pair, ':', 2) AS DOUBLE) AS score
  FROM exploded
)
SELECT run_id, category, CAST(max(pos) AS INTEGER) AS rank, term, arg_max(score, pos) AS chi2
FROM terms GROUP BY run_id, category, term"""

SAVED_REPORT_TERM_RUNS = f"""
WITH parsed AS ({PARSE_REPORT})
SELECT term, CAST(count(DISTINCT run_id) AS BIGINT) AS runs, CAST(count(*) AS BIGINT) AS selections,
       max(chi2) AS best
FROM parsed GROUP BY term"""

APPEND_DICTIONARY_JOB = _with(_REPORT_LINES) + """
, runs AS (SELECT run_id, bool_and(valid) AS ok FROM classified GROUP BY run_id),
terms AS (
  SELECT DISTINCT c.run_id, split_part(unnest(c.pairs), ':', 1) AS term
  FROM classified c JOIN runs r USING (run_id) WHERE r.ok
)
SELECT c.run_id, 0 AS section, c.line_no AS pos, c.line
FROM classified c JOIN runs r USING (run_id) WHERE r.ok
UNION ALL
SELECT run_id, 1, NULL, string_agg(term, ', ' ORDER BY term) FROM terms GROUP BY run_id
UNION ALL
SELECT run_id, 2, NULL, NULL FROM runs WHERE NOT ok"""

DEDUPE_REVIEWS = """
SELECT * FROM reviews QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY arrival_time) = 1"""

LABEL_VARIANTS = f"""
WITH per_label AS (
  SELECT category, count(*) AS rows, lower({_strip('category')}) AS normal
  FROM reviews WHERE category IS NOT NULL GROUP BY category
)
SELECT normal, list(category ORDER BY category) AS variants, CAST(sum(rows) AS BIGINT) AS rows
FROM per_label GROUP BY normal HAVING count(*) >= 2"""

REPEATED_TEXTS = """
SELECT review_text AS text, CAST(count(DISTINCT review_id) AS BIGINT) AS reviews,
       CAST(count(DISTINCT category) AS BIGINT) AS categories
FROM reviews WHERE review_text IS NOT NULL
GROUP BY review_text HAVING count(DISTINCT review_id) >= 2"""

LATE_ARRIVALS_BY_CATEGORY = """
SELECT CAST(date_trunc('month', review_time AT TIME ZONE 'UTC') AS DATE) AS month,
       coalesce(category, '') AS category,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE epoch_us(arrival_time) - epoch_us(review_time) > 86400000000) AS BIGINT) AS late,
       max(epoch_us(arrival_time) - epoch_us(review_time)) / 86400000000.0 AS max_delay_days
FROM reviews GROUP BY ALL"""

WINDOWED_CATEGORY_VOLUME = """
WITH w AS (
  SELECT date_trunc('day', review_time AT TIME ZONE 'UTC') AS window_start, coalesce(category, '') AS category,
         epoch_us(arrival_time) > epoch_us(date_trunc('day', review_time AT TIME ZONE 'UTC') AT TIME ZONE 'UTC') + 3 * 86400000000 AS is_late
  FROM reviews
)
SELECT window_start, category, CAST(count(*) FILTER (WHERE NOT is_late) AS BIGINT) AS reviews,
       CAST(count(*) FILTER (WHERE is_late) AS BIGINT) AS late
FROM w GROUP BY ALL"""

STOPWORD_HITS = _with(STOP_DEFAULT, CORPUS) + f"""
, occ AS (SELECT unnest({_TOKENS}) AS term FROM corpus),
doc AS (SELECT unnest(list_distinct({_TOKENS})) AS term FROM corpus)
SELECT s.term,
       CAST((SELECT count(*) FROM occ WHERE occ.term = s.term) AS BIGINT) AS occurrences,
       CAST((SELECT count(*) FROM doc WHERE doc.term = s.term) AS BIGINT) AS docs
FROM stop s"""

CORPUS_STATS_BY_CATEGORY = _with(STOP_DEFAULT, CORPUS) + f"""
, toks AS (SELECT row_number() OVER () AS rid, review_id, category, {_TOKENS} AS tokens FROM corpus),
kept AS (SELECT rid, category, unnest(tokens) AS term FROM toks),
kept2 AS (SELECT * FROM kept WHERE term NOT IN (SELECT term FROM stop)),
per_label AS (
  SELECT category, count(*) AS docs, count(DISTINCT review_id) AS distinct_reviews, sum(len(tokens)) AS raw_tokens
  FROM toks GROUP BY category
),
kept_stats AS (
  SELECT category, count(*) AS kept_tokens, count(DISTINCT term) AS distinct_terms, count(DISTINCT rid) AS non_empty
  FROM kept2 GROUP BY category
)
SELECT p.category, CAST(p.docs AS BIGINT) AS docs, CAST(p.distinct_reviews AS BIGINT) AS distinct_reviews,
       CAST(p.docs - coalesce(k.non_empty, 0) AS BIGINT) AS empty_docs, CAST(p.raw_tokens AS BIGINT) AS raw_tokens,
       CAST(coalesce(k.kept_tokens, 0) AS BIGINT) AS kept_tokens, CAST(coalesce(k.distinct_terms, 0) AS BIGINT) AS distinct_terms
FROM per_label p LEFT JOIN kept_stats k USING (category)"""

TERM_FIRST_SEEN = _with(STOP_DEFAULT) + f"""
, corpus AS (SELECT coalesce(category, '') AS category, coalesce(review_text, '') AS text, review_time FROM reviews),
doc_terms AS (SELECT category, review_time, unnest(list_distinct({_TOKENS})) AS term FROM corpus)
SELECT category, term, min(review_time) AS first_seen, CAST(count(*) AS BIGINT) AS docs
FROM doc_terms WHERE term NOT IN (SELECT term FROM stop) GROUP BY category, term"""

INCREMENTAL_TERM_COUNTS_UPSERT = _with(STOP_DEFAULT) + f"""
, corpus AS (SELECT coalesce(category, '') AS category, coalesce(review_text, '') AS text,
                    CAST(arrival_time AT TIME ZONE 'UTC' AS DATE) AS batch_date FROM reviews),
doc_terms AS (SELECT category, batch_date, unnest(list_distinct({_TOKENS})) AS term FROM corpus)
SELECT category, term, CAST(count(*) AS BIGINT) AS a, max(batch_date) AS last_date
FROM doc_terms WHERE term NOT IN (SELECT term FROM stop) GROUP BY category, term"""

SCORE_SUMMARY_BY_CATEGORY = f"""
WITH d AS ({CHI_SQUARE_SCORES}), o AS ({CHI_SQUARE_SCORES_OCCURRENCE}),
ds AS (SELECT category, count(*) AS pairs, max(chi2) AS doc_max, count(*) FILTER (WHERE chi2 = 0) AS doc_zero FROM d GROUP BY category),
os AS (SELECT category, min(chi2) AS occ_min, max(chi2) AS occ_max, count(*) FILTER (WHERE chi2 < 0) AS occ_negative FROM o GROUP BY category)
SELECT category, CAST(pairs AS BIGINT) AS pairs, doc_max, CAST(doc_zero AS BIGINT) AS doc_zero, occ_min, occ_max,
       CAST(coalesce(occ_negative, 0) AS BIGINT) AS occ_negative
FROM ds LEFT JOIN os USING (category)"""


def _labelled_top(corpus: str, k: int, label: str) -> str:
    return _with(
        STOP_DEFAULT, corpus, _doc_pairs(), DOC_SIZES, _cells("doc_pairs", "doc_sizes"), SCORES, _ranked(k)
    ) + f"SELECT category AS {label}, rank, term, chi2 FROM ranked"


TOP_TERMS_BY_PRODUCT = _labelled_top(
    "corpus AS (SELECT asin AS category, coalesce(review_text, '') AS text FROM reviews)", 10, "asin"
)

TOP_TERMS_BY_RATING = _labelled_top(
    """corpus AS (
  SELECT CASE WHEN overall IS NULL THEN '' ELSE CAST(CAST(trunc(overall) AS BIGINT) AS VARCHAR) END AS category,
         coalesce(review_text, '') AS text
  FROM reviews
)""",
    75,
    "rating",
)

TOP_TERMS_BY_HELPFULNESS = _labelled_top(
    """corpus AS (
  SELECT CASE WHEN helpful IS NULL OR len(helpful) <> 2 OR helpful[1] IS NULL
                   OR helpful[2] IS NULL OR helpful[2] <= 0 THEN 'unrated'
              WHEN helpful[1] * 2 >= helpful[2] THEN 'helpful'
              ELSE 'unhelpful' END AS category,
         coalesce(review_text, '') AS text
  FROM reviews
)""",
    75,
    "helpfulness",
)

TOP_TERMS_SUMMARY_TEXT = _labelled_top(
    "corpus AS (SELECT coalesce(category, '') AS category, coalesce(summary, '') AS text FROM reviews)",
    75,
    "category",
)

TOP_TERMS_DEDUPLICATED = _labelled_top(
    f"""corpus AS (
  SELECT coalesce(category, '') AS category, coalesce(review_text, '') AS text
  FROM ({DEDUPE_REVIEWS})
)""",
    75,
    "category",
)

TOP_TERMS_MONTHLY = _with(STOP_DEFAULT) + f"""
, corpus AS (
  SELECT CAST(date_trunc('month', review_time AT TIME ZONE 'UTC') AS DATE) AS month,
         coalesce(category, '') AS category, coalesce(review_text, '') AS text
  FROM reviews
),
doc_terms AS (SELECT month, category, unnest(list_distinct({_TOKENS})) AS term FROM corpus),
pairs AS (
  SELECT month, category, term, count(*) AS a FROM doc_terms
  WHERE term NOT IN (SELECT term FROM stop) GROUP BY ALL
),
sizes AS (SELECT month, category, count(*) AS m FROM corpus GROUP BY ALL),
ns AS (SELECT month, count(*) AS n FROM corpus GROUP BY ALL),
abc AS (
  SELECT p.month, p.category, p.term, p.a,
         CAST(sum(p.a) OVER (PARTITION BY p.month, p.term) - p.a AS BIGINT) AS b,
         CAST(s.m - p.a AS BIGINT) AS c, CAST(ns.n AS BIGINT) AS n
  FROM pairs p JOIN sizes s USING (month, category) JOIN ns USING (month)
),
cells AS (SELECT month, category, term, a, b, c, n - a - b - c AS d, n FROM abc),
parts AS (
  SELECT *, CAST(CAST(a AS HUGEINT) * d - CAST(b AS HUGEINT) * c AS DOUBLE) AS x,
         CAST(a + b AS DOUBLE) * (a + c) * (b + d) * (c + d) AS den
  FROM cells
),
scores AS (SELECT month, category, term, CASE WHEN x = 0 OR den = 0 THEN 0.0 ELSE n * x * x / den END AS chi2 FROM parts)
SELECT month, category, CAST(row_number() OVER (PARTITION BY month, category ORDER BY chi2 DESC, term) AS INTEGER) AS rank,
       term, chi2
FROM scores QUALIFY rank <= 20"""

_MONTH = "CAST(date_trunc('month', review_time AT TIME ZONE 'UTC') AS DATE)"

TERM_TREND_BY_MONTH = _with(*_DOC_BASE, SCORES, _ranked(75)) + f"""
, mcorpus AS (
  SELECT coalesce(category, '') AS category, coalesce(review_text, '') AS text, {_MONTH} AS month
  FROM reviews
),
month_docs AS (SELECT category, month, count(*) AS category_docs FROM mcorpus GROUP BY ALL),
mterms AS (SELECT category, month, unnest(list_distinct({_TOKENS})) AS term FROM mcorpus),
hits AS (
  SELECT t.category, t.month, t.term, count(*) AS docs
  FROM mterms t JOIN ranked r ON t.category = r.category AND t.term = r.term
  GROUP BY ALL
),
grid AS (
  SELECT r.category, r.rank, r.term, m.month, m.category_docs
  FROM ranked r JOIN month_docs m ON r.category = m.category
),
trend AS (
  SELECT g.category, g.rank, g.term, g.month, CAST(coalesce(h.docs, 0) AS BIGINT) AS docs,
         CAST(g.category_docs AS BIGINT) AS category_docs
  FROM grid g LEFT JOIN hits h
    ON g.category = h.category AND g.month = h.month AND g.term = h.term
)
SELECT category, rank, term, month, docs, category_docs, docs / category_docs AS share,
       docs - lag(docs) OVER (PARTITION BY category, term ORDER BY month) AS change
FROM trend"""

TOP_TERMS_BY_REVIEWER = _with(
    STOP_DEFAULT,
    "corpus AS (SELECT reviewer_id AS category, coalesce(review_text, '') AS text FROM reviews)",
    _doc_pairs(),
    DOC_SIZES,
    _cells("doc_pairs", "doc_sizes"),
) + """
, parts AS (
  SELECT *, a + c AS reviews,
         CAST(CAST(a AS HUGEINT) * d - CAST(b AS HUGEINT) * c AS DOUBLE) AS x,
         CAST(a + b AS DOUBLE) * (a + c) * (b + d) * (c + d) AS den
  FROM cells WHERE a + c >= 20
),
scores AS (
  SELECT category, term, reviews, a AS docs,
         CASE WHEN x = 0 OR den = 0 THEN 0.0 ELSE n * x * x / den END AS chi2
  FROM parts
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY category ORDER BY chi2 DESC, term) AS INTEGER) AS rank
  FROM scores QUALIFY rank <= 10
)
SELECT category AS reviewer_id, CAST(reviews AS BIGINT) AS reviews, rank, term, chi2,
       CAST(docs AS BIGINT) AS docs, docs / reviews AS share
FROM ranked"""

TERM_BURSTS_BY_MONTH = f"""
WITH trend AS ({TERM_TREND_BY_MONTH}),
prev AS (
  SELECT category, rank, term, month, docs, share,
         coalesce(sum(docs) OVER w, 0) AS s,
         least(3, datediff('month', min(month) OVER (PARTITION BY category, term), month)) AS n
  FROM trend
  WINDOW w AS (PARTITION BY category, term ORDER BY month
               RANGE BETWEEN INTERVAL 3 MONTHS PRECEDING AND INTERVAL 1 MONTH PRECEDING)
)
SELECT category, rank, term, month, docs, share, s / n AS trailing_docs,
       CASE WHEN s > 0 THEN docs / (s / n) END AS lift
FROM prev
WHERE n > 0 AND docs >= 3 AND docs * n > 2 * s"""

_KEPT_POSITIONS = f"""toks AS (SELECT row_number() OVER () AS rid, {_TOKENS} AS tokens FROM corpus),
pos_terms AS (
  SELECT rid, CAST(generate_subscripts(tokens, 1) AS INTEGER) AS pos, unnest(tokens) AS term FROM toks
),
kept AS (SELECT * FROM pos_terms WHERE term NOT IN (SELECT term FROM stop))"""

COLLOCATIONS = _with(STOP_DEFAULT, CORPUS, _KEPT_POSITIONS) + """
, pairs AS (
  SELECT x.term AS first_term, y.term AS second_term, count(*) AS a
  FROM kept x JOIN kept y ON x.rid = y.rid AND x.pos + 1 = y.pos GROUP BY ALL
),
abc AS (
  SELECT *, sum(a) OVER (PARTITION BY second_term) - a AS b, sum(a) OVER (PARTITION BY first_term) - a AS c,
         sum(a) OVER () AS n
  FROM pairs
),
cells AS (SELECT *, n - a - b - c AS d FROM abc WHERE a >= 5)
SELECT first_term, second_term, CAST(a AS BIGINT) AS occurrences,
       CAST(n AS DOUBLE) * CAST(a * d - b * c AS DOUBLE) * CAST(a * d - b * c AS DOUBLE)
         / (CAST(a + b AS DOUBLE) * (a + c) * (b + d) * (c + d)) AS chi2
FROM cells WHERE a * d > b * c"""

REVIEW_VECTORS_JOB = _with(*_DOC_BASE, SCORES, _ranked(75)) + f"""
, vocabulary AS (SELECT term, row_number() OVER (ORDER BY term) - 1 AS i FROM (SELECT DISTINCT term FROM ranked)),
records AS (
  SELECT review_id, coalesce(category, '') AS label, coalesce(review_text, '') AS text FROM ({DEDUPE_REVIEWS})
),
used AS (SELECT review_id, unnest({_TOKENS}) AS term FROM records),
entries AS (SELECT review_id, term, i, count(*) AS times FROM used JOIN vocabulary USING (term) GROUP BY ALL),
weighted AS (
  SELECT review_id, i,
         times * ln(((SELECT count(*) FROM records) + 1) / (count(*) OVER (PARTITION BY term) + 1)) AS weight
  FROM entries
)
SELECT review_id, any_value(label) AS label,
       coalesce(list(CAST(i AS INTEGER) ORDER BY i) FILTER (WHERE i IS NOT NULL), []) AS indices,
       coalesce(list(weight ORDER BY i) FILTER (WHERE i IS NOT NULL), []) AS weights
FROM records LEFT JOIN weighted USING (review_id) GROUP BY review_id"""


def _json_text(key: str) -> str:
    return f"""CASE json_type(value, '$.{key}')
         WHEN 'VARCHAR' THEN json_extract_string(value, '$.{key}')
         WHEN 'OBJECT' THEN NULL WHEN 'ARRAY' THEN NULL WHEN 'NULL' THEN NULL
         ELSE CAST(json_extract(value, '$.{key}') AS VARCHAR) END"""


def _json_number(key: str) -> str:
    return f"""CASE WHEN json_type(value, '$.{key}') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')
         THEN CAST(json_extract(value, '$.{key}') AS DOUBLE) END"""


LOAD_REVIEWS_JOB = f"""
SELECT line_id, file_name, line_no, {_json_text('reviewerID')} AS reviewer_id, {_json_text('asin')} AS asin,
       {_json_text('category')} AS category, {_json_text('reviewText')} AS review_text,
       {_json_text('summary')} AS summary, {_json_number('overall')} AS overall,
       CASE WHEN json_type(value, '$.helpful') = 'ARRAY'
              AND coalesce(list_bool_and(list_transform(CAST(json_extract(value, '$.helpful') AS JSON[]),
                  lambda x: json_type(x) IN ('BIGINT', 'UBIGINT', 'NULL'))), true)
            THEN TRY_CAST(json_extract(value, '$.helpful') AS BIGINT[]) END AS helpful,
       to_timestamp({_json_number('unixReviewTime')}) AS review_time
FROM review_lines WHERE NOT ({_BLANK}) AND try(json_type(value)) = 'OBJECT'"""

SAVED_REPORT_DRIFT_JOB = f"""
WITH saved AS ({PARSE_REPORT}), fresh AS ({TOP_TERMS}),
lengths AS (SELECT run_id, category, count(*) AS m FROM saved GROUP BY ALL),
counted AS (
  SELECT r.run_id, f.category, f.term, f.rank
  FROM (SELECT DISTINCT run_id FROM saved) r CROSS JOIN fresh f
  LEFT JOIN lengths l ON l.run_id = r.run_id AND l.category = f.category
  WHERE m IS NULL OR f.rank <= m
)
SELECT run_id, category, term, s.rank AS saved_rank, c.rank AS fresh_rank,
       CASE WHEN c.rank IS NULL THEN 'dropped' WHEN s.rank IS NULL THEN 'added' ELSE 'kept' END AS change
FROM saved s FULL JOIN counted c USING (run_id, category, term)"""

TERM_SENTIMENT_BY_RATING_SHIFT = _with(*_DOC_BASE, SCORES, _ranked(75)) + f"""
, rated AS (
  SELECT coalesce(category, '') AS category, coalesce(review_text, '') AS text, overall <= 2 AS low
  FROM reviews WHERE NOT isnan(overall) AND (overall <= 2 OR overall >= 4)
),
sizes AS (
  SELECT category, count(*) FILTER (WHERE low) AS l, count(*) FILTER (WHERE NOT low) AS h FROM rated
  GROUP BY category HAVING l > 0 AND h > 0
),
used AS (SELECT category, low, unnest(list_distinct({_TOKENS})) AS term FROM rated),
hits AS (
  SELECT category, term, count(*) FILTER (WHERE low) AS low_docs, count(*) FILTER (WHERE NOT low) AS high_docs
  FROM used GROUP BY ALL
),
counted AS (
  SELECT category, term, l, h, coalesce(low_docs, 0) AS low_docs, coalesce(high_docs, 0) AS high_docs
  FROM ranked JOIN sizes USING (category) LEFT JOIN hits USING (category, term)
)
SELECT category,
       CAST(row_number() OVER (PARTITION BY category ORDER BY abs(high_docs * l - low_docs * h) DESC, term) AS INTEGER) AS rank,
       term, low_docs, high_docs, low_docs / l AS low_share, high_docs / h AS high_share,
       high_docs / h - low_docs / l AS shift
FROM counted"""

SCAN_REPORT_FILES = """
SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY line_no, line_id) AS line_no, value FROM report_lines"""

DEVSET_JOB = f"""
SELECT line_id, category, value FROM ({QUARANTINE_REVIEW_LINES}) JOIN review_lines USING (line_id)
WHERE status = 'ok'
QUALIFY row_number() OVER (PARTITION BY category ORDER BY sha256(CAST(line_id AS VARCHAR)))
  <= ceil(count(*) OVER (PARTITION BY category) / 10)"""

SELECTION_STABILITY = _with(STOP_DEFAULT, CORPUS) + f"""
, parts AS (SELECT r.run, c.* FROM corpus c JOIN (SELECT unnest(range(-1, 10)) AS run) r ON r.run <> c.review_id % 10),
terms AS (SELECT run, category, unnest(list_distinct({_TOKENS})) AS term FROM parts),
pairs AS (
  SELECT run, category, term, count(*) AS a FROM terms WHERE term NOT IN (SELECT term FROM stop) GROUP BY ALL
),
sizes AS (SELECT run, category, count(*) AS m, sum(count(*)) OVER (PARTITION BY run) AS n FROM parts GROUP BY run, category),
abc AS (
  SELECT run, category, term, a, CAST(sum(a) OVER (PARTITION BY run, term) - a AS BIGINT) AS b,
         m - a AS c, CAST(n AS BIGINT) AS n
  FROM pairs JOIN sizes USING (run, category)
),
cells AS (SELECT *, n - a - b - c AS d FROM abc),
scored AS (
  SELECT run, category, term, CAST(a * d - b * c AS DOUBLE) AS x, n,
         CAST(a + b AS DOUBLE) * (a + c) * (b + d) * (c + d) AS den
  FROM cells
),
ranked AS (
  SELECT run, category, term, row_number() OVER (
    PARTITION BY run, category ORDER BY CASE WHEN x = 0 OR den = 0 THEN 0.0 ELSE n * x * x / den END DESC, term) AS rank
  FROM scored QUALIFY rank <= 75
)
SELECT category, term, CAST(max(rank) FILTER (run = -1) AS INTEGER) AS rank,
       CAST(count(*) FILTER (run >= 0) AS INTEGER) AS runs,
       CAST(min(rank) FILTER (run >= 0) AS INTEGER) AS best_rank,
       CAST(max(rank) FILTER (run >= 0) AS INTEGER) AS worst_rank
FROM ranked GROUP BY category, term"""

# A space before the text lets every word follow a character that is not a letter.
TERM_QUOTES = _with(*_DOC_BASE, SCORES, _ranked(75)) + f"""
, records AS (
  SELECT review_id, coalesce(category, '') AS category, coalesce(review_text, '') AS text, coalesce(helpful[1], 0) AS votes
  FROM ({DEDUPE_REVIEWS})
),
uses AS (SELECT *, unnest(list_distinct({_TOKENS})) AS term FROM records),
chosen AS (
  SELECT u.*, row_number() OVER (PARTITION BY category, term ORDER BY votes DESC, review_id) AS pos
  FROM uses u SEMI JOIN ranked USING (category, term) QUALIFY pos <= 3
)
SELECT category, term, CAST(pos AS INTEGER) AS pos, review_id, regexp_extract(' ' || text,
       '[^A-Za-z]((?:[A-Za-z]+[^A-Za-z]+){{0,5}}?(?i:' || term || ')(?:[^A-Za-z]+[A-Za-z]+){{0,5}})(?:[^A-Za-z]|$)', 1) AS quote
FROM chosen"""

LABEL_REPAIR_JOB = f"""
WITH deduped AS ({DEDUPE_REVIEWS}),
labelled AS (SELECT asin, category, lower({_strip('category')}) AS normal FROM deduped WHERE {_strip('category')} <> ''),
product AS (
  SELECT asin, normal FROM labelled GROUP BY asin, normal
  QUALIFY row_number() OVER (PARTITION BY asin ORDER BY count(*) DESC, normal) = 1
),
spelt AS (
  SELECT normal, category FROM labelled GROUP BY normal, category
  QUALIFY row_number() OVER (PARTITION BY normal ORDER BY count(*) DESC, category) = 1
)
SELECT d.review_id, d.asin, d.category AS old_category, coalesce(s.category, '') AS category
FROM deduped d LEFT JOIN product p USING (asin) LEFT JOIN spelt s ON s.normal = p.normal"""

MISSPELT_TERMS = _with(STOP_DEFAULT, CORPUS) + f"""
, tokens AS (SELECT unnest(list_distinct({_TOKENS})) AS term FROM corpus),
words AS (SELECT term, count(*) AS docs FROM tokens GROUP BY term)
SELECT t.term, t.docs, u.term AS correction, u.docs AS correction_docs
FROM words t JOIN words u ON u.docs >= 20 * t.docs AND abs(length(t.term) - length(u.term)) <= 1
WHERE length(t.term) >= 5 AND t.term NOT IN (SELECT term FROM stop) AND damerau_levenshtein(t.term, u.term) = 1
QUALIFY row_number() OVER (PARTITION BY t.term ORDER BY u.docs DESC, u.term) = 1"""

REVIEWER_RINGS = f"""
WITH RECURSIVE posted AS (
  SELECT reviewer_id, list_transform(regexp_extract_all(review_text, '[A-Za-z]+'), lambda t: lower(t)) AS words
  FROM ({DEDUPE_REVIEWS}) WHERE len(words) >= 10
),
shared AS (SELECT words, list(DISTINCT reviewer_id) AS posters FROM posted GROUP BY words HAVING len(posters) > 1),
links AS (SELECT DISTINCT a, unnest(posters) AS b FROM (SELECT posters, unnest(posters) AS a FROM shared)),
reach AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reach r JOIN links l ON l.a = r.b),
rings AS (SELECT a AS reviewer_id, min(b) AS ring, count(*) AS reviewers FROM reach GROUP BY a),
copied AS (SELECT reviewer_id, count(*) AS copied FROM posted SEMI JOIN shared USING (words) GROUP BY reviewer_id)
SELECT ring, reviewer_id, reviewers, copied FROM rings JOIN copied USING (reviewer_id)"""
