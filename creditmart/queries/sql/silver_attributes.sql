WITH aged AS (SELECT * REPLACE ({integer age} AS age) FROM bronze_attributes),
repaired AS (
    SELECT * REPLACE (CAST(CASE WHEN age BETWEEN 18 AND 100 THEN age
        ELSE coalesce(quantile_disc(age, 0.5) OVER (PARTITION BY processing_date), 30)
        END AS DOUBLE) AS age)
    FROM aged)
SELECT *, if(regexp_full_match(ssn, '\d{3}-\d{2}-\d{4}'), 1, 0) AS ssn_valid,
       CASE WHEN age >= 65 THEN '65+' WHEN age >= 55 THEN '55-64' WHEN age >= 45 THEN '45-54'
            WHEN age >= 35 THEN '35-44' WHEN age >= 25 THEN '25-34' ELSE '18-24' END AS age_bucket,
       if(occupation = 'Lawyer', 1, 0) AS is_lawyer,
       if(occupation = 'Mechanic', 1, 0) AS is_mechanic,
       if(occupation = 'Media_Manager', 1, 0) AS is_mediamanager
FROM repaired
