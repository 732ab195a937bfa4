SELECT
    coalesce(nullif(replace(cabin[1], 'T', 'A'), ''), 'M') AS deck,
    count(*) FILTER (survived = 0) AS n_died,
    count(*) FILTER (survived = 1) AS n_survived,
    100 * avg(1 - survived) AS pct_died,
    100 * avg(survived) AS pct_survived
FROM passengers_train
GROUP BY 1
