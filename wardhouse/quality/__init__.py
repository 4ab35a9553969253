"""Data quality: validation rules, cleaning audits and nightly load monitoring."""
