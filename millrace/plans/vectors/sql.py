"""DuckDB SQL equivalents of the vector queries."""

VECTORS = """
SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda part: isfinite(part))) = 64
"""

VECTOR_ROW_FEATURES = f"""
SELECT vec_id, list_avg(v) AS mean_value,
       list_filter(range(64), lambda slot: v[slot + 1] <> 0)::INTEGER[] AS nonzero_positions,
       peak - 1 AS peak_position,
       list_transform(v, lambda part, slot: CASE WHEN slot = peak THEN 0 ELSE part END) AS without_peak,
       list_reverse(v) AS reversed, 0.6 * v[1] - 0.4 * v[2] AS mapped_x, -0.6 * v[1] + 0.8 * v[2] AS mapped_y
FROM (SELECT *, list_position(v, list_max(v)) AS peak FROM ({VECTORS}))
"""
