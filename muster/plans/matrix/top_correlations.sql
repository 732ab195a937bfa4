WITH numbers AS (
    SELECT * REPLACE (if(isnan(value), NULL, value) AS value)
    FROM (SELECT * REPLACE (survived::DOUBLE AS survived) FROM feature_matrix)
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS('^f[0-9]|survived')))
),
pairs AS (
    SELECT
        l.feature AS feature_a,
        r.feature AS feature_b,
        if(r.value IS NULL, NULL, l.value) AS a,
        if(l.value IS NULL, NULL, r.value) AS b
    FROM numbers l
    JOIN numbers r USING (passenger_id)
    WHERE l.feature < r.feature
),
correlations AS (
    SELECT
        feature_a,
        feature_b,
        if(min(a) < max(a) AND min(b) < max(b), corr(a, b), NULL) AS correlation
    FROM pairs
    GROUP BY ALL
)
SELECT
    *,
    row_number() OVER (ORDER BY round(abs(correlation), 9) DESC, feature_a, feature_b)::INT AS place
FROM correlations
WHERE abs(correlation) > 0.1
