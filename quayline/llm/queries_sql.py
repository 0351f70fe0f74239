"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""


def _lower_ascii(expr: str) -> str:
    return (
        f"translate({expr}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


URL_VERDICTS = f"""
WITH rules(verdict, rule_host, rule_path) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'),
           ('block', 'example.org', '/en/1'), ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
), rests AS (
    SELECT page_id, if(contains(url, '://'), substr(url, strpos(url, '://') + 3), '') AS rest
    FROM pages
), parts AS (
    SELECT row_number() OVER () AS page, page_id,
           {_lower_ascii("regexp_extract(rest, '^[^/?#]*')")} AS host,
           regexp_extract(rest, '^[^/?#]*([^?#]*)', 1) AS path
    FROM rests
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM parts LEFT JOIN rules
  ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page ORDER BY length(rule) DESC) = 1
"""

EXACT_COPIES = f"""
WITH texts AS (SELECT doc_id, {_lower_ascii("coalesce(text, '')")} AS text FROM documents)
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       row_number() OVER (copies ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(text) AS text_sha256
FROM texts
WINDOW copies AS (PARTITION BY text)
"""

REPEATED_PASSAGES = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS document, doc_id,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT document, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts
), windows AS (
    SELECT *, if(count(*) OVER ahead = 35, string_agg(word, ' ') OVER ahead, NULL) AS passage
    FROM words
    WINDOW ahead AS (PARTITION BY document ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
), judged AS (
    SELECT document, word, place, count(passage) OVER (PARTITION BY passage) > 1 AS repeated
    FROM windows
), covered AS (
    SELECT document, word, place,
           bool_or(repeated) OVER (PARTITION BY document ORDER BY place ROWS 34 PRECEDING)
               AS removed
    FROM judged
), runs AS (
    SELECT document, removed, min(place)::INT AS start, count(*) AS size,
           string_agg(word, ' ' ORDER BY place) AS passage
    FROM (SELECT *, place - row_number() OVER (PARTITION BY document, removed ORDER BY place) AS run
          FROM covered)
    GROUP BY document, removed, run
)
SELECT doc_id, coalesce(sum(size), 0)::BIGINT AS n_words,
       coalesce(sum(size) FILTER (removed), 0)::BIGINT AS n_removed,
       sha256(coalesce(string_agg(passage, ' ' ORDER BY start) FILTER (NOT removed), ''))
           AS kept_sha256,
       coalesce(list({'start': start, 'stop': (start + size)::INT} ORDER BY start) FILTER (removed),
                []) AS repeats
FROM texts LEFT JOIN runs USING (document)
GROUP BY document, doc_id
"""
