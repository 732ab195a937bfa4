WITH train AS (
    SELECT * REPLACE (if(isnan(age), NULL, age) AS age, if(isnan(fare), NULL, fare) AS fare)
    FROM passengers_train
)
SELECT
    ticket,
    count(*) AS n_passengers,
    sum(survived)::BIGINT AS n_survived,
    avg(survived) AS survival_rate,
    sum(if(sex = 'female', survived, 0))::BIGINT AS n_female_survived,
    median(fare) AS median_fare,
    count(DISTINCT embarked) AS n_ports,
    arg_min(full_name, passenger_id) AS first_name
FROM train
GROUP BY ticket
