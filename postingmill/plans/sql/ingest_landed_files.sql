WITH
{{landed_records}}
SELECT * EXCLUDE (landed_at, item) FROM landed_records
