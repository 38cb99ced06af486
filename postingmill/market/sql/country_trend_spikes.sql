WITH
daily AS (
    SELECT country, CAST(posted_date AS DATE) AS date, count(*) AS posts
    FROM stored_jobs WHERE country IS NOT NULL AND posted_date IS NOT NULL GROUP BY ALL
),
calendar AS (
    SELECT country, CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date
    FROM daily GROUP BY country
),
series AS (SELECT country, date, coalesce(posts, 0) AS posts FROM calendar LEFT JOIN daily USING (country, date))
SELECT
    *,
    CAST(sum(posts) OVER (days ROWS 6 PRECEDING) AS BIGINT) AS posts_7d,
    CASE WHEN row_number() OVER days > 28
        THEN avg(posts) OVER (days ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
    END AS baseline,
    baseline IS NOT NULL AND posts >= 5 AND posts > 2 * baseline AS is_spike
FROM series
WINDOW days AS (PARTITION BY country ORDER BY date)
