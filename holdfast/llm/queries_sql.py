"""Brute-force DuckDB SQL reference implementations of queries in :mod:`holdfast.llm.queries`."""

NEAREST_EMBEDDINGS = """
    WITH vectors AS (
        SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector FROM embeddings
        WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)),
    scores AS (
        SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
        FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id WHERE q.vec_id % 50 = 0)
    SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
    FROM scores QUALIFY rank <= 5"""


def _words_sql(pattern: str) -> str:
    lowered = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    return f"regexp_extract_all({lowered}, '{pattern}') AS words"


_PLAIN_WORDS = _words_sql(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_SPACED_WORDS = _words_sql(r"[^\x20\x09-\x0D]+")

CONTAMINATION_REPORT = f"""
    WITH docs AS (SELECT doc_id, {_PLAIN_WORDS} FROM documents),
    windows AS (
        SELECT item_id::VARCHAR AS item_id, least(len(words), 13) AS size,
               unnest(list_transform(range(1, len(words) - size + 2), lambda i: words[i : i + size - 1])) AS passage
        FROM (SELECT item_id, {_PLAIN_WORDS} FROM benchmark) WHERE len(words) > 0),
    passages AS (
        SELECT doc_id, unnest(range(1, len(words) - size + 2)) AS start,
               unnest(list_transform(range(1, len(words) - size + 2), lambda i: words[i : i + size - 1])) AS passage
        FROM (SELECT *, unnest((SELECT list(DISTINCT size) FROM windows)) AS size FROM docs)),
    hits AS (
        SELECT doc_id, count(DISTINCT word) AS hit, list_sort(list_distinct(list(item_id))) AS items
        FROM (SELECT *, unnest(range(start, start + size)) AS word FROM passages JOIN windows USING (passage))
        GROUP BY 1)
    SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
           sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
           n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
    FROM docs LEFT JOIN hits USING (doc_id)"""

NEAR_DUPLICATE_GROUPS = f"""
    WITH RECURSIVE sets AS (
        SELECT doc_id, list_distinct(list_transform(
            range(greatest(len(words) - 3, sign(len(words)))), lambda i: words[i + 1 : i + 4])) AS shingles
        FROM (SELECT doc_id, {_SPACED_WORDS} FROM documents)),
    held AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
    links AS MATERIALIZED (
        SELECT a.doc_id, b.doc_id AS other FROM held a JOIN held b USING (shingle) WHERE a.doc_id != b.doc_id
        GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))),
    reached AS (
        SELECT doc_id, doc_id AS other FROM documents
        UNION SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other)
    SELECT doc_id, len(shingles) AS n_shingles,
           (SELECT min(other) FROM reached WHERE doc_id = sets.doc_id) AS component_id,
           (SELECT count(*) FROM links WHERE doc_id = sets.doc_id) AS n_links
    FROM sets"""
