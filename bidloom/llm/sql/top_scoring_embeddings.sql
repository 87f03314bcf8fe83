WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector
    FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
),
scores AS (
    SELECT query.vec_id AS query_id, other.vec_id,
           list_sum([pair[1] * pair[2] FOR pair IN list_zip(query.vector, other.vector)]) AS score
    FROM vectors AS query
    JOIN vectors AS other ON query.vec_id <> other.vec_id AND len(query.vector) = len(other.vector)
    WHERE query.vec_id % 100 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
       vec_id, score::BIGINT AS score
FROM scores
QUALIFY rank <= 10
ORDER BY query_id, rank
