"""DuckDB SQL reference implementations of the parts of :mod:`basketflow.llm.queries` that need no fitted model."""

import string

from basketflow.llm.queries import URL_RULES
from basketflow.llm.quality_rules import SYMBOL
from basketflow.llm.text import WORD


def _ascii_lower(expr: str) -> str:
    return f"translate(coalesce({expr}, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


EXACT_DUPLICATES = f"""
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size, doc_id = keep_id AS kept,
       text_sha256
FROM (SELECT doc_id, sha256({_ascii_lower("text")}) AS text_sha256 FROM documents)
WINDOW copies AS (PARTITION BY text_sha256)"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE sets AS (
    SELECT doc_id, list_distinct([array_to_string(w[i:i + 3], ' ')
                                  FOR i IN generate_series(1, greatest(len(w) - 3, least(len(w), 1)))]) AS shingles
    FROM (SELECT doc_id, regexp_extract_all({_ascii_lower("text")}, '{WORD}') AS w FROM documents)
),
entries AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id AS one, b.doc_id AS other FROM entries a JOIN entries b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS one FROM sets UNION SELECT doc_id, other FROM reached JOIN links USING (one)
)
SELECT doc_id, len(any_value(shingles)) AS n_shingles, min(one) AS component_id
FROM sets JOIN reached USING (doc_id) GROUP BY doc_id"""

# The verdict is null when no rule matches.
URL_RULE_MATCHES = f"""
WITH rules(verdict, domain, prefix) AS (VALUES {", ".join(str(tuple(rule)) for rule in URL_RULES)}),
located AS (
    SELECT page_id, {_ascii_lower("regexp_extract(url, '://([^/?#]*)', 1)")} AS host,
           coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages
)
SELECT DISTINCT ON (page_id) page_id, host, path, domain || prefix AS rule, verdict
FROM located LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
ORDER BY page_id, length(rule) DESC"""

BASE_QUALITY_SIGNALS = f"""
WITH split AS (
    SELECT doc_id, text, regexp_extract_all(text, '{WORD}') AS w,
           [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '{WORD}')] AS lines
    FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents)
),
repeated AS (
    SELECT doc_id, i FROM (SELECT doc_id, unnest([{{i: i, words: w[i:i + 4]}} FOR i IN generate_series(1, len(w) - 4)],
                                                 max_depth := 2) FROM split)
    QUALIFY count(*) OVER (PARTITION BY doc_id, words) > 1
),
covered AS (SELECT doc_id, count(DISTINCT i + k) AS words FROM repeated, range(5) AS steps(k) GROUP BY doc_id)
SELECT doc_id, len(w) AS n_words, coalesce(length(array_to_string(w, '')), 0) AS word_chars,
       len(regexp_extract_all(text, '{SYMBOL}')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(words, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)"""
