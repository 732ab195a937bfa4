WITH levels AS (
    SELECT
        unnest(['pclass', 'sex', 'sibsp', 'parch', 'embarked']) AS feature,
        unnest([pclass::VARCHAR, sex, sibsp::VARCHAR, parch::VARCHAR, embarked]) AS level_text,
        score,
        survived
    FROM (SELECT DISTINCT * FROM fold_scores WHERE scored_as = 'valid' AND NOT isnan(score))
    JOIN passengers_train USING (passenger_id)
)
SELECT
    feature,
    level_text,
    count(*) AS n_scored,
    avg(survived) AS positive_rate,
    avg(score) AS mean_score,
    avg(pow(score - survived, 2)) AS brier,
    avg(((score >= 0.5)::INT = survived)::INT) AS accuracy
FROM levels
GROUP BY feature, level_text
