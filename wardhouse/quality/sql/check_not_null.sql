SELECT rule_name, row_key FROM required_values WHERE missing
