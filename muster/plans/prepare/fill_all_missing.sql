SELECT * REPLACE (
    coalesce(if(isnan(age), NULL, age), -1) AS age,
    coalesce(if(isnan(fare), NULL, fare), -1) AS fare
)
FROM passengers_train
