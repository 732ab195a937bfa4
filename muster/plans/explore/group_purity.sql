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
)
SELECT
    surname AS group_name,
    n_members,
    n_survived,
    n_survived / n_members AS group_rate,
    if(n_survived = 0, 'all_died', if(n_survived = n_members, 'all_survived', 'mixed')) AS purity,
    sum(n_members) OVER (
        PARTITION BY
            n_survived // gcd(n_survived, n_members), n_members // gcd(n_survived, n_members)
    )::BIGINT AS members_at_rate
FROM families
