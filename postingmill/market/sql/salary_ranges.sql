WITH
{{pay}}
SELECT ingest_seq, job_id, currency, period, yearly_min, yearly_max FROM pay
