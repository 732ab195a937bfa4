WITH blended AS (
    SELECT passenger_id, count(*)::INT AS n_folds, avg(score) AS p_survived
    FROM (SELECT DISTINCT * FROM fold_scores)
    WHERE scored_as = 'test' AND NOT isnan(score)
    GROUP BY passenger_id
),
titled AS (
    SELECT *, string_split(string_split(full_name, ', ')[2], '. ')[1] AS title
    FROM passengers_test
)
SELECT
    passenger_id,
    (round(p_survived, 12) >= 0.5)::INT AS model_prediction,
    if((sex = 'female' AND age <= 18) OR title = 'Master', 1, 0) AS rule_prediction,
    if(model_prediction = 1 OR rule_prediction = 1, 1, 0) AS prediction
FROM titled
LEFT JOIN blended USING (passenger_id)
