WITH passengers AS (
    SELECT * REPLACE (if(isnan(age), NULL, age) AS age, if(isnan(fare), NULL, fare) AS fare)
    FROM (
        SELECT 'train' AS split, * FROM passengers_train
        UNION ALL BY NAME
        SELECT 'test' AS split, * FROM passengers_test
    )
),
titled AS (
    SELECT *, string_split(string_split(full_name, ', ')[2], '. ')[1] AS title
    FROM passengers
),
answers AS (
    SELECT full_name, if(isnan(age), NULL, age) AS age, min(survived) AS survived
    FROM outcome_register
    GROUP BY 1, 2
    HAVING count(DISTINCT survived) = 1
),
labelled AS (
    SELECT p.*, if(split = 'train', p.survived, a.survived) AS label
    FROM titled p
    LEFT JOIN answers a
        ON a.full_name = p.full_name AND a.age IS NOT DISTINCT FROM if(isnan(p.age), NULL, p.age)
),
predicted AS (
    SELECT
        split,
        label,
        unnest(['all_die', 'sex_only', 'girls_and_masters']) AS rule_name,
        unnest([
            0,
            if(sex = 'female', 1, 0),
            if((sex = 'female' AND age <= 18) OR title = 'Master', 1, 0)
        ]) AS prediction
    FROM labelled
)
SELECT
    rule_name,
    split,
    count(label) AS n_labelled,
    count(*) FILTER (label = prediction) AS n_correct,
    avg((label = prediction)::INT) AS accuracy
FROM predicted
GROUP BY ALL
