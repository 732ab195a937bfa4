WITH passengers AS (
    SELECT * REPLACE (if(isnan(age), NULL, age) AS age, if(isnan(fare), NULL, fare) AS fare)
    FROM (
        SELECT 'train' AS split, * FROM passengers_train
        UNION ALL BY NAME
        SELECT 'test' AS split, * FROM passengers_test
    )
),
keyed AS (
    SELECT
        *,
        regexp_replace(
            regexp_replace(regexp_extract(full_name, '^[^(,]*'), '[[:punct:]]', '', 'g'),
            '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g'
        ) AS family
    FROM passengers
),
families AS (
    SELECT family, median(survived) AS rate
    FROM keyed
    GROUP BY family
    HAVING count(DISTINCT split) = 2 AND median(sibsp + parch + 1) FILTER (split = 'train') > 1
),
tickets AS (
    SELECT ticket, median(survived) AS rate
    FROM keyed
    GROUP BY ticket
    HAVING count(DISTINCT split) = 2
),
encoded AS (
    SELECT
        split,
        passenger_id,
        coalesce(families.rate, avg(survived) OVER ()) AS family_rate,
        (families.rate IS NOT NULL)::INT AS family_known,
        coalesce(tickets.rate, avg(survived) OVER ()) AS ticket_rate,
        (tickets.rate IS NOT NULL)::INT AS ticket_known
    FROM keyed
    LEFT JOIN families USING (family)
    LEFT JOIN tickets USING (ticket)
)
SELECT
    *,
    (family_rate + ticket_rate) / 2 AS survival_rate,
    (family_known + ticket_known) / 2 AS survival_known
FROM encoded
