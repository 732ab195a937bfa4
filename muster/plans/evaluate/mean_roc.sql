WITH scored AS (
    SELECT DISTINCT fold, scored_as, passenger_id, score, survived
    FROM fold_scores
    JOIN passengers_train USING (passenger_id)
    WHERE scored_as = 'valid' AND NOT isnan(score)
),
steps AS (
    SELECT fold, scored_as, score AS threshold, sum(survived) AS pos, sum(1 - survived) AS neg
    FROM scored
    GROUP BY ALL
    UNION ALL
    SELECT DISTINCT fold, scored_as, NULL::DOUBLE, 0, 0
    FROM scored
),
points AS (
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
),
segments AS (
    SELECT fold, fpr AS x0, tpr AS y0, lead(fpr) OVER onward AS x1, lead(tpr) OVER onward AS y1
    FROM points
    WHERE fpr IS NOT NULL AND tpr IS NOT NULL
    WINDOW onward AS (PARTITION BY fold ORDER BY point_no)
),
areas AS (
    SELECT sum((x1 - x0) * (y0 + y1) / 2) AS auc
    FROM segments
    GROUP BY fold
),
readings AS (
    SELECT k, if(k = 0, 0, coalesce(y0 + (y1 - y0) * (k / 99 - x0) / (x1 - x0), y0)) AS tpr
    FROM range(100) grid(k)
    JOIN segments ON x0 <= k / 99 AND k / 99 < coalesce(x1, 2)
),
means AS (
    SELECT k, avg(tpr) AS mean_tpr, stddev_pop(tpr) AS std_tpr, lag(avg(tpr)) OVER (ORDER BY k) AS y
    FROM readings
    GROUP BY k
)
SELECT
    k::INT AS point_no,
    k / 99 AS fpr,
    mean_tpr,
    std_tpr,
    greatest(mean_tpr - std_tpr, 0) AS tpr_lower,
    least(mean_tpr + std_tpr, 1) AS tpr_upper,
    sum((mean_tpr + y) / 2 / 99) OVER () AS mean_auc,
    (SELECT stddev_pop(auc) FROM areas) AS std_auc
FROM means
