SELECT
    ticket,
    count(DISTINCT cabin) AS n_cabins,
    count(*) AS n_passengers,
    min(cabin) AS first_cabin,
    max(cabin) AS last_cabin
FROM passengers_train
GROUP BY ticket
HAVING n_cabins > 1
