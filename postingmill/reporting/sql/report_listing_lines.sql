WITH
{{reported}},
{{report_rows}}
SELECT section, line FROM report_rows WHERE part > 3
ORDER BY part, place
