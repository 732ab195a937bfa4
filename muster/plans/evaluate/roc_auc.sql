WITH scored AS (
    SELECT DISTINCT fold, scored_as, passenger_id, score, survived
    FROM fold_scores
    JOIN passengers_train USING (passenger_id)
    WHERE scored_as IN ('fit', 'valid') AND NOT isnan(score)
),
ranked AS (
    SELECT
        *,
        rank() OVER (PARTITION BY fold, scored_as ORDER BY score)
            + (count(*) OVER (PARTITION BY fold, scored_as, score) - 1) / 2 AS middle_rank
    FROM scored
)
SELECT
    fold,
    scored_as,
    count(*) FILTER (survived = 1) AS n_positive,
    count(*) FILTER (survived = 0) AS n_negative,
    (sum(middle_rank * survived) - n_positive * (n_positive + 1) / 2)
        / nullif(n_positive * n_negative, 0) AS auc
FROM ranked
GROUP BY fold, scored_as
