"""DuckDB SQL reference implementations of deduplication and search, for small tables."""

_LOWERCASED_DOCS_SQL = """
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                                 'abcdefghijklmnopqrstuvwxyz') AS content
    FROM documents
"""

EXACT_DUPLICATE_GROUPS_SQL = f"""
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(content) AS text_sha256
FROM ({_LOWERCASED_DOCS_SQL})
WINDOW copies AS (PARTITION BY content)
"""

NEAR_DUPLICATE_GROUPS_SQL = rf"""
WITH RECURSIVE
split AS (SELECT doc_id, regexp_extract_all(content, '[^\x20\x09-\x0D]+') AS words
          FROM ({_LOWERCASED_DOCS_SQL})),
placed AS (SELECT doc_id, len(words) AS n_words, unnest(words) AS word,
                  generate_subscripts(words, 1) AS place
           FROM split),
shingles AS (
    SELECT DISTINCT doc_id, shingle
    FROM (SELECT *, concat_ws(' ', word, lead(word, 1) OVER along, lead(word, 2) OVER along,
                              lead(word, 3) OVER along, lead(word, 4) OVER along) AS shingle
          FROM placed WINDOW along AS (PARTITION BY doc_id ORDER BY place))
    WHERE place <= greatest(n_words - 4, 1)),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles
          FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
common AS (SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n_common
           FROM shingles x JOIN shingles y ON x.shingle = y.shingle AND x.doc_id <> y.doc_id
           GROUP BY a, b),
links AS (SELECT a, b FROM common JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
          WHERE 100 * n_common >= 85 * (x.n_shingles + y.n_shingles - n_common)),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, b FROM reach JOIN links ON a = reached)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM sizes JOIN reach USING (doc_id)
GROUP BY doc_id, n_shingles
"""

_TERMS_SQL = r"""unnest(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term"""

TOP_MATCHES_SQL = f"""
WITH
postings AS (SELECT doc_id, term, count(*) AS tf
             FROM (SELECT doc_id, {_TERMS_SQL} FROM documents) GROUP BY doc_id, term),
lengths AS (SELECT doc_id, sum(tf) AS n FROM postings GROUP BY doc_id),
totals AS (SELECT count(*) AS n_documents, sum(n) AS n_terms FROM lengths),
norms AS (SELECT doc_id, 50 + (50 * n * n_documents) // n_terms AS norm FROM lengths, totals),
weights AS (
    SELECT term, floor(1000 * ln((2 * n_documents + 2) / (2 * count(*) + 1)))::BIGINT AS weight
    FROM postings, totals GROUP BY term, n_documents),
asked AS (SELECT DISTINCT * FROM (SELECT item_id, {_TERMS_SQL} FROM benchmark)),
scores AS (
    SELECT item_id, doc_id,
           sum(weight * ((1000000000 * tf) // (1000 * tf + 20 * norm)))::BIGINT AS score
    FROM asked JOIN weights USING (term) JOIN postings USING (term) JOIN norms USING (doc_id)
    GROUP BY item_id, doc_id)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank,
       doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 50
"""
