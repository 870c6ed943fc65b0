"""DuckDB equivalents of the queries in :mod:`staywatch.llm.queries` that can be expressed in plain SQL."""

_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""


def _ngrams_sql(table: str, key: str, length: str) -> str:
    """Build a subquery of all ``length``-word n-grams in a table's ``words``, as ``phrase``, ``start`` and ``size``."""
    return f"""(
        SELECT {key}, start, size, string_agg(word, ' ') OVER (
            PARTITION BY {key}, size ORDER BY start ROWS BETWEEN CURRENT ROW AND size - 1 FOLLOWING) AS phrase
        FROM (SELECT {key}, unnest(words) AS word, generate_subscripts(words, 1) AS start,
            len(words) AS n_words, {length} AS size FROM {table})
        QUALIFY start + size - 1 <= n_words)"""


BENCHMARK_OVERLAP = f"""
    WITH texts AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
    items AS (SELECT item_id, {_WORDS_SQL} AS words FROM benchmark),
    sought AS {_ngrams_sql("items", "item_id", "least(len(words), 10)")},
    hits AS (
        SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + size)) AS place
        FROM {_ngrams_sql("texts, (SELECT DISTINCT size AS wanted FROM sought)", "doc_id", "wanted")}
        JOIN (SELECT item_id, phrase FROM sought) USING (phrase))
    SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
        sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, n_hit > 0 AS contaminated
    FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN hits USING (doc_id) GROUP BY doc_id, n_words"""

ARCHIVED_PAGES = """
    WITH payloads AS (
        SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest,
            if(payload_bytes >= 100, nullif(min(page_id) OVER (PARTITION BY html), page_id), NULL) AS refers_to
        FROM pages)
    SELECT * EXCLUDE (refers_to), if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
    FROM payloads"""

NEAREST_VECTORS = """
    WITH vectors AS (
        SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
    scores AS (
        SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
        FROM vectors q, vectors c WHERE q.vec_id % 20 = 0 AND q.vec_id <> c.vec_id)
    SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
        vec_id, score
    FROM scores QUALIFY rank <= 20"""

DEDUPLICATED_TEXTS = rf"""
    WITH texts AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
    removed AS (
        SELECT DISTINCT doc_id, unnest(range(start, start + size)) AS place, true AS is_removed
        FROM (FROM {_ngrams_sql("texts", "doc_id", "50")} QUALIFY min(doc_id) OVER (PARTITION BY phrase) < doc_id)),
    placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    SELECT doc_id, count(word) AS n_words, count(is_removed) AS n_removed,
        sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (is_removed IS NULL), '')) AS kept_sha256
    FROM documents LEFT JOIN placed USING (doc_id) LEFT JOIN removed USING (doc_id, place) GROUP BY doc_id"""
