WITH signs AS (
    SELECT vec_id, [coalesce(x > 0 AND NOT isnan(x), false) FOR x IN embedding] AS bits
    FROM embeddings
    WHERE len(embedding) > 0
),
distances AS (
    SELECT
        queries.vec_id AS query_id,
        items.vec_id,
        len([1 FOR pair IN list_zip(queries.bits, items.bits) IF pair[1] <> pair[2]])::INT AS distance
    FROM signs queries, signs items
    WHERE queries.vec_id % 50 = 0
)
SELECT
    query_id,
    row_number() OVER (PARTITION BY query_id ORDER BY distance, vec_id)::INT AS rank,
    vec_id,
    distance
FROM distances
QUALIFY rank <= 10
