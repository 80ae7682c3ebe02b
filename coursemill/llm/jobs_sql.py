"""DuckDB reference queries, over table views, for the exactly computable corpus job outputs."""

_ALPHANUMERIC_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]+"


def _tokenize_sql(pattern: str) -> str:
    lowercase_sql = (
        "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )
    return f"regexp_extract_all(coalesce({lowercase_sql}, ''), '{pattern}')"


BENCHMARK_OVERLAPS = f"""
    WITH docs AS (SELECT doc_id, {_tokenize_sql(_ALPHANUMERIC_PATTERN)} AS w FROM documents),
    items AS (SELECT item_id, {_tokenize_sql(_ALPHANUMERIC_PATTERN)} AS w, least(len(w), 13) AS n FROM benchmark),
    windows AS (
        SELECT item_id, n, unnest([w[i:i + n - 1] FOR i IN range(1, len(w) - n + 2)]) AS run
        FROM items WHERE n > 0),
    runs AS (
        SELECT doc_id, unnest(range(1, len(w) - n + 2)) AS start,
               unnest([w[i:i + n - 1] FOR i IN range(1, len(w) - n + 2)]) AS run
        FROM docs JOIN (SELECT DISTINCT n FROM windows) ON n <= len(w)),
    hits AS (
        SELECT doc_id, count(DISTINCT place) AS hit, list_sort(list_distinct(list(item))) AS ids
        FROM (SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + n)) AS place
              FROM runs JOIN windows USING (run))
        GROUP BY doc_id)
    SELECT doc_id, len(w) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
           sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256,
           n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
    FROM docs LEFT JOIN hits USING (doc_id)"""

NEAR_DUPLICATES = f"""
    WITH RECURSIVE sets AS (
        SELECT doc_id, list_distinct([
            hash(array_to_string(w[i:i + 4], ' '))
            FOR i IN range(1, greatest(len(w) - 4, sign(len(w))) + 1)]) AS shingles
        FROM (SELECT doc_id, {_tokenize_sql(_NON_WHITESPACE_PATTERN)} AS w FROM documents)),
    held AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
    links AS MATERIALIZED (
        SELECT a.doc_id, b.doc_id AS other FROM held a JOIN held b USING (shingle)
        GROUP BY a.doc_id, b.doc_id, a.size, b.size
        HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))),
    reached AS (
        SELECT doc_id, doc_id AS origin FROM sets
        UNION SELECT other, origin FROM reached JOIN links USING (doc_id))
    SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
    FROM sets JOIN (SELECT doc_id, min(origin) AS component_id FROM reached GROUP BY doc_id)
    USING (doc_id)"""

UNIGRAM_SCORES = f"""
    WITH tokens AS (
        SELECT doc_id, crc32(doc_id::VARCHAR) % 7 = 2 AS held_out,
               unnest(list_append({_tokenize_sql(_NON_WHITESPACE_PATTERN)}, ' ')) AS token
        FROM documents),
    counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token)
    SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known,
           (SELECT sum(c)::BIGINT FROM counts) AS train_tokens,
           sum(log10((coalesce(c, 0) + 1) / (SELECT sum(c + 1) + 1 FROM counts))) AS base_score
    FROM tokens LEFT JOIN counts USING (token)
    GROUP BY doc_id, held_out"""
