SELECT * EXCLUDE (line, arrived_at, valid) FROM parsed_records
