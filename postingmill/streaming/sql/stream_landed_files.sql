WITH
{{landed_records}}
SELECT * EXCLUDE (item) FROM landed_records
