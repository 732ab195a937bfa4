WITH words AS (
    SELECT
        *,
        nullif(regexp_extract(full_name, ',[\t-\r\x{85}\pZ]([\pL\pN_]+)', 1), '') AS word,
        if(contains(full_name, ','), regexp_replace(full_name, ',[^,]*$', ''), NULL) AS surname
    FROM passengers_train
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
    WHERE person_kind <> 'man' AND surname IS NOT NULL
    GROUP BY surname
    HAVING count(*) > 1
),
members AS (
    SELECT
        people.*,
        coalesce(families.surname, 'noGroup') AS group_name,
        (n_survived - survived) / (n_members - 1) AS others_rate
    FROM people
    LEFT JOIN families ON families.surname = if(person_kind = 'man', NULL, people.surname)
),
judged AS (
    SELECT
        *,
        (person_kind = 'woman') = (survived = 1) AS plain_correct,
        (person_kind = 'woman' AND others_rate = 0)
            OR (person_kind = 'boy' AND others_rate = 1) AS overturned
    FROM members
)
SELECT
    person_kind,
    pclass,
    count(*) AS n_rows,
    count(*) FILTER (plain_correct) AS n_plain_correct,
    count(*) FILTER (overturned) AS n_overturned,
    count(*) FILTER (overturned AND NOT plain_correct) AS n_gained,
    count(*) FILTER (overturned AND plain_correct) AS n_lost
FROM judged
GROUP BY ALL
