SELECT * FROM latest_appointments WHERE patient_id IN (SELECT patient_id FROM stg_patients)
