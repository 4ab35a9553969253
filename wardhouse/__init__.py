"""A PySpark clinic data warehouse that transforms raw CSV exports into validated tables, reports and predictions."""
