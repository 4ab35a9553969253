SELECT state, patient_id, lifetime_revenue_usd, rank() OVER richest_first AS rank_in_state
FROM dim_patients
WINDOW richest_first AS (PARTITION BY state ORDER BY lifetime_revenue_usd DESC)
QUALIFY rank_in_state <= 3
