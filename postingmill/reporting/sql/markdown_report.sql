WITH
{{reported}},
{{report_outline}}
SELECT position, line FROM report_outline
