WITH answers AS (
    SELECT full_name, if(isnan(age), NULL, age) AS age, min(survived) AS survived
    FROM outcome_register
    GROUP BY 1, 2
    HAVING count(DISTINCT survived) = 1
),
labelled AS (
    SELECT p.*, a.survived AS label
    FROM passengers_test p
    LEFT JOIN answers a
        ON a.full_name = p.full_name AND a.age IS NOT DISTINCT FROM if(isnan(p.age), NULL, p.age)
)
SELECT
    sex,
    pclass,
    count(*) AS n_passengers,
    count(label) AS n_labelled,
    count(*) FILTER (label = (sex = 'female')::INT) AS n_correct,
    n_correct / nullif(n_labelled, 0) AS accuracy
FROM labelled
GROUP BY sex, pclass
