WITH scored AS (
    SELECT DISTINCT fold, scored_as, passenger_id, score, survived
    FROM fold_scores
    JOIN passengers_train USING (passenger_id)
    WHERE scored_as IN ('fit', 'valid') AND NOT isnan(score)
)
SELECT
    fold,
    scored_as,
    count(*) AS n_scored,
    count(*) FILTER (score >= 0.5) AS n_predicted_survivors,
    count(*) FILTER ((score >= 0.5)::INT = survived) AS n_correct,
    n_correct / n_scored AS accuracy
FROM scored
GROUP BY fold, scored_as
