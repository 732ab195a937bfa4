WITH scored AS (
    SELECT DISTINCT fold, passenger_id, score, survived
    FROM fold_scores
    JOIN passengers_train USING (passenger_id)
    WHERE scored_as = 'valid' AND NOT isnan(score)
),
candidates AS (
    SELECT DISTINCT
        fold,
        score AS threshold,
        count(*) FILTER (survived = 1) OVER at_or_above AS n_hits,
        count(*) FILTER (survived = 0) OVER at_or_above AS n_false_alarms,
        count(*) FILTER (survived = 1) OVER whole_fold - n_hits AS n_misses,
        count(*) OVER whole_fold AS n_scored
    FROM scored
    WINDOW
        whole_fold AS (PARTITION BY fold),
        at_or_above AS (whole_fold ORDER BY score DESC)
)
SELECT
    *,
    n_hits / (n_hits + n_false_alarms) AS precision,
    n_hits / nullif(n_hits + n_misses, 0) AS recall,
    1 - (n_false_alarms + n_misses) / n_scored AS accuracy
FROM candidates
QUALIFY row_number() OVER (PARTITION BY fold ORDER BY n_false_alarms + n_misses, threshold DESC) = 1
