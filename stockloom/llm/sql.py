"""DuckDB reference queries for the parts of the corpus query results that can be expressed in SQL."""

CONVERSATION_DIGESTS = """
WITH turns AS (SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations),
joined AS (
    SELECT conv_id, count(*) AS n_turns,
           string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn NULLS LAST, role, text) AS transcript,
           string_agg(if(role = 'assistant', text, ''), '' ORDER BY turn NULLS LAST, role, text) AS loss
    FROM turns GROUP BY conv_id
)
SELECT conv_id, n_turns, sha256(transcript) AS turns_sha256, length(loss) AS loss_chars, sha256(loss) AS loss_sha256
FROM joined
"""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS components FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scores AS (
    SELECT query.vec_id AS query_id, other.vec_id, list_dot_product(query.components, other.components)::BIGINT AS score
    FROM vectors AS query JOIN vectors AS other ON other.vec_id <> query.vec_id
    WHERE query.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scores QUALIFY rank <= 20
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest FROM pages
),
linked AS (
    SELECT *,
           if(payload_bytes >= 1000, nullif(max(page_id) OVER (PARTITION BY payload_digest), page_id), NULL) AS target
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest, if(target IS NULL, 'response', 'revisit') AS record_type,
       target AS refers_to, 1 AS n_requests
FROM linked
"""

INFILLING_EXAMPLES = r"""
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, '[^\n]*\n|[^\n]+') AS lines, len(lines) AS n,
           sha256('7:' || doc_id) AS digest, [('0x' || digest[8 * i + 1:8 * i + 8])::BIGINT FOR i IN range(4)] AS draws
    FROM documents
),
parts AS (
    SELECT *, list_sort([draws[1] % (n + 1), draws[2] % (n + 1)]) AS cuts,
           coalesce(array_to_string(lines[1:cuts[1]], ''), '') AS head,
           coalesce(array_to_string(lines[cuts[1] + 1:cuts[2]], ''), '') AS middle,
           coalesce(array_to_string(lines[cuts[2] + 1:], ''), '') AS tail,
           CASE WHEN whole = '' OR regexp_matches(whole, '<[PSM]>') THEN 'plain'
                WHEN draws[4] % 100 < 50 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn
)
SELECT doc_id, n, form,
       if(form <> 'plain', length(head), NULL) AS prefix_chars,
       if(form <> 'plain', length(middle), NULL) AS middle_chars,
       sha256(CASE form WHEN 'psm' THEN '<P>' || head || '<S>' || tail || '<M>' || middle
                        WHEN 'spm' THEN '<S>' || tail || '<P>' || head || '<M>' || middle
                        ELSE whole END) AS output_sha256,
       sha256(whole) AS restored_sha256
FROM parts
"""

SKETCHED_DUPLICATES = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered,
           regexp_extract_all(lowered, '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i:i + 2], ' ') FOR i IN range(1, greatest(len(words) - 1, 2))]) AS shingle
    FROM split WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT one.doc_id AS here, other.doc_id AS there, count(*) AS common
    FROM shingles AS one JOIN shingles AS other USING (shingle) GROUP BY ALL
),
links AS (
    SELECT here, there FROM shared JOIN sizes AS one ON one.doc_id = here JOIN sizes AS other ON other.doc_id = there
    WHERE 100 * common >= 85 * (one.n + other.n - common)
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sizes UNION SELECT doc_id, there FROM reached JOIN links ON here = other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n
"""
