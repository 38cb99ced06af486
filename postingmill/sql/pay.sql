-- The stored rows whose employment type is a pay text, with its yearly ends.
pay_texts AS (
    SELECT
        *,
        left(employment_type, 1) AS currency,
        string_split(employment_type, '/')[-1] AS period,
        string_split(employment_type, ' - ') AS amounts
    FROM stored_jobs
),
pay AS (
    SELECT *, CAST(list_min(yearly) AS DOUBLE) AS yearly_min, CAST(list_max(yearly) AS DOUBLE) AS yearly_max
    FROM (
        SELECT *, list_transform(amounts, lambda amount:
            try_cast(regexp_replace(amount, '[^0-9.]', '', 'g') AS DECIMAL(24, 6))
            * if(contains(amount, 'K'), 1000, 1)
            * CASE period WHEN 'hr' THEN 2080 WHEN 'month' THEN 12 ELSE 1 END
        ) AS yearly
        FROM pay_texts
        WHERE len(amounts) <= 2 AND list_bool_and(list_transform(amounts, lambda amount:
            regexp_full_match(amount, '[€£$][0-9]+(,[0-9]{3})*(\.[0-9]+)?K?/(hr|month|yr)')
            AND starts_with(amount, currency) AND ends_with(amount, '/' || period)
        ))
    )
)
