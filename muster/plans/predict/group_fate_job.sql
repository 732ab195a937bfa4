WITH passengers AS (
    SELECT * REPLACE (if(isnan(age), NULL, age) AS age, if(isnan(fare), NULL, fare) AS fare)
    FROM (
        SELECT 'train' AS split, * FROM passengers_train
        UNION ALL BY NAME
        SELECT 'test' AS split, * FROM passengers_test
    )
),
words AS (
    SELECT
        *,
        nullif(regexp_extract(full_name, ',[\t-\r\x{85}\pZ]([\pL\pN_]+)', 1), '') AS word,
        if(contains(full_name, ','), regexp_replace(full_name, ',[^,]*$', ''), NULL) AS surname
    FROM passengers
),
people AS (
    SELECT
        *,
        CASE
            WHEN word IN ('Capt', 'Don', 'Major', 'Col', 'Rev', 'Dr', 'Sir', 'Mr', 'Jonkheer')
                THEN 'man'
            WHEN word = 'Master' THEN 'boy'
            ELSE 'woman'
        END AS person_kind
    FROM words
),
families AS (
    SELECT surname, count(*) AS n_members, sum(survived)::BIGINT AS n_survived
    FROM people
    WHERE split = 'train' AND person_kind <> 'man' AND surname IS NOT NULL
    GROUP BY surname
    HAVING count(*) > 1
),
by_surname AS (
    SELECT people.*, if(person_kind <> 'man' AND n_members > 1, surname, 'noGroup') AS surname_group
    FROM people
    LEFT JOIN families USING (surname)
),
first_on_ticket AS (
    SELECT ticket, arg_min(surname_group, passenger_id) AS ticket_group
    FROM by_surname
    WHERE split = 'train'
    GROUP BY ticket
),
linked AS (
    SELECT
        by_surname.*,
        CASE
            WHEN person_kind <> 'man' AND surname_group = 'noGroup'
                THEN coalesce(ticket_group, 'noGroup')
            ELSE surname_group
        END AS linked_group
    FROM by_surname
    LEFT JOIN first_on_ticket USING (ticket)
),
rates AS (
    SELECT linked_group, avg(survived) AS group_rate
    FROM linked
    WHERE split = 'train' AND linked_group <> 'noGroup'
    GROUP BY linked_group
)
SELECT
    passenger_id,
    person_kind,
    linked_group AS group_name,
    group_rate,
    CASE person_kind
        WHEN 'woman' THEN if(group_rate = 0, 0, 1)
        WHEN 'boy' THEN if(group_rate = 1, 1, 0)
        ELSE 0
    END AS prediction
FROM linked
LEFT JOIN rates USING (linked_group)
WHERE split = 'test'
