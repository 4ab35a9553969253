SELECT * EXCLUDE (_source_file, _ingested_at) RENAME (lowest AS normal_low, highest AS normal_high)
FROM flagged_results
