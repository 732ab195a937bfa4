WITH train AS (
    SELECT * REPLACE (if(isnan(age), NULL, age) AS age, if(isnan(fare), NULL, fare) AS fare)
    FROM passengers_train
),
cells AS (
    SELECT cohort, outcome, count(passenger_id) AS n_rows
    FROM (VALUES ('all'), ('young_males'), ('third_class_females')) cohorts(cohort)
    JOIN (VALUES (0), (1)) outcomes(outcome) ON true
    LEFT JOIN train
        ON survived = outcome
        AND CASE cohort
            WHEN 'young_males' THEN sex = 'male' AND age < 16
            WHEN 'third_class_females' THEN sex = 'female' AND pclass = 3
            ELSE true
        END
    GROUP BY ALL
)
SELECT
    cohort,
    outcome AS survived,
    n_rows,
    100 * n_rows / nullif(sum(n_rows) OVER (PARTITION BY cohort), 0) AS pct
FROM cells
