WITH blended AS (
    SELECT passenger_id, count(*)::INT AS n_folds, avg(score) AS p_survived
    FROM (SELECT DISTINCT * FROM fold_scores)
    WHERE scored_as = 'test' AND NOT isnan(score)
    GROUP BY passenger_id
)
SELECT *, 1 - p_survived AS p_died, (round(p_survived, 12) >= 0.5)::INT AS prediction
FROM blended
SEMI JOIN passengers_test USING (passenger_id)
