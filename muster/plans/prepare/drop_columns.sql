SELECT passenger_id, pclass, if(isnan(age), NULL, age) AS age, if(isnan(fare), NULL, fare) AS fare
FROM passengers_test
