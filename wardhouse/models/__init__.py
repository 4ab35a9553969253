"""The clinic's data model: table names and the transformations from bronze to silver and gold."""
