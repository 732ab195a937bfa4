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
flagged AS (
    SELECT
        *,
        string_split(full_name, ', ')[1] AS surname,
        if(sex = 'female' OR title = 'Master', 1, 0) AS flag
    FROM titled
),
by_surname AS (
    SELECT surname, count(*) AS n, sum(survived) AS s, sum(flag) AS c, sum(flag * survived) AS cs
    FROM flagged
    WHERE split = 'train'
    GROUP BY surname
    HAVING n > 1
),
by_ticket AS (
    SELECT ticket, count(*) AS n, sum(survived) AS s, sum(flag) AS c, sum(flag * survived) AS cs
    FROM flagged
    WHERE split = 'train'
    GROUP BY ticket
    HAVING n > 1
),
by_cabin AS (
    SELECT cabin, count(*) AS n, sum(survived) AS s, sum(flag) AS c, sum(flag * survived) AS cs
    FROM flagged
    WHERE split = 'train'
    GROUP BY cabin
    HAVING n > 1
)
SELECT
    split,
    passenger_id,
    by_surname.n AS surname_n,
    by_surname.s::BIGINT AS surname_survived,
    (by_surname.c - flag)::BIGINT AS surname_cohort_n,
    by_surname.cs::BIGINT AS surname_cohort_survived,
    by_surname.s / (by_surname.n + 1) AS surname_rate,
    if(surname_cohort_n = -1, 0, by_surname.cs / nullif(surname_cohort_n + 1, 0))
        AS surname_cohort_rate,
    by_ticket.n AS ticket_n,
    by_ticket.s::BIGINT AS ticket_survived,
    (by_ticket.c - flag)::BIGINT AS ticket_cohort_n,
    by_ticket.cs::BIGINT AS ticket_cohort_survived,
    by_ticket.s / (by_ticket.n + 1) AS ticket_rate,
    if(ticket_cohort_n = -1, 0, by_ticket.cs / nullif(ticket_cohort_n + 1, 0))
        AS ticket_cohort_rate,
    by_cabin.n AS cabin_n,
    by_cabin.s::BIGINT AS cabin_survived,
    (by_cabin.c - flag)::BIGINT AS cabin_cohort_n,
    by_cabin.cs::BIGINT AS cabin_cohort_survived,
    by_cabin.s / (by_cabin.n + 1) AS cabin_rate,
    if(cabin_cohort_n = -1, 0, by_cabin.cs / nullif(cabin_cohort_n + 1, 0))
        AS cabin_cohort_rate
FROM flagged
LEFT JOIN by_surname ON by_surname.surname IS NOT DISTINCT FROM flagged.surname
LEFT JOIN by_ticket ON by_ticket.ticket IS NOT DISTINCT FROM flagged.ticket
LEFT JOIN by_cabin ON by_cabin.cabin IS NOT DISTINCT FROM flagged.cabin
