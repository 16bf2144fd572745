SELECT customer_id, snapshot_date, processing_date, age, occupation, ssn_valid, age_bucket,
       if(age < 30, 1, 0) AS is_young_adult, if(age >= 30 AND age < 50, 1, 0) AS is_middle_aged,
       if(age >= 50, 1, 0) AS is_senior, is_lawyer, is_mechanic, is_mediamanager AS is_media_manager,
       if(occupation = 'Doctor', 1, 0) AS is_doctor, if(occupation = 'Engineer', 1, 0) AS is_engineer,
       if(occupation = 'Teacher', 1, 0) AS is_teacher, if(occupation = 'Manager', 1, 0) AS is_manager,
       2 - is_lawyer - is_doctor - is_engineer + is_mechanic + is_mediamanager AS occupation_risk_score
FROM silver_attributes
