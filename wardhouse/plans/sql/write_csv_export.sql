-- Every source value comes back unchanged, except that CSV cannot tell the empty string from null.
SELECT nullif(COLUMNS('^[^_].*'), '') AS "\0" FROM appointments
