SELECT
    row_number() OVER (ORDER BY count(*) DESC, cabin)::INT AS place,
    cabin,
    count(*) AS n_passengers,
    count(DISTINCT ticket) AS n_tickets
FROM passengers_train
WHERE cabin <> ''
GROUP BY cabin
QUALIFY place <= 10
