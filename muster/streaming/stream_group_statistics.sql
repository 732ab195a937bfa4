WITH titled AS (
    SELECT *, string_split(string_split(full_name, ', ')[2], '. ')[1] AS title
    FROM passengers_train
)
SELECT
    ticket,
    count(*) AS n_passengers,
    count(*) FILTER (survived = 1) AS n_survived,
    count(*) FILTER (sex = 'female' OR title = 'Master') AS n_cohort,
    count(*) FILTER ((sex = 'female' OR title = 'Master') AND survived = 1) AS n_cohort_survived,
    n_survived / (n_passengers + 1) AS ticket_rate
FROM titled
GROUP BY ticket
HAVING n_passengers > 1
