WITH scored AS (
    SELECT DISTINCT fold, scored_as, passenger_id, score, survived
    FROM fold_scores
    JOIN passengers_train USING (passenger_id)
    WHERE scored_as IN ('fit', 'valid') AND NOT isnan(score)
),
steps AS (
    SELECT fold, scored_as, score AS threshold, sum(survived) AS pos, sum(1 - survived) AS neg
    FROM scored
    GROUP BY ALL
    UNION ALL
    SELECT DISTINCT fold, scored_as, NULL::DOUBLE, 0, 0
    FROM scored
)
SELECT
    fold,
    scored_as,
    row_number() OVER falling - 1 AS point_no,
    threshold,
    sum(neg) OVER falling / nullif(sum(neg) OVER curve, 0) AS fpr,
    sum(pos) OVER falling / nullif(sum(pos) OVER curve, 0) AS tpr
FROM steps
WINDOW
    curve AS (PARTITION BY fold, scored_as),
    falling AS (curve ORDER BY threshold DESC NULLS FIRST)
