-- Daily exchange rate per currency from its first to its last quote, last quote carried forward.
WITH q AS (SELECT currency, rate_day, max(rate) AS rate FROM coin_rates GROUP BY 1, 2),
span AS (SELECT currency, min(rate_day) AS lo, max(rate_day) AS hi FROM q GROUP BY 1),
days AS (SELECT currency, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS rate_day FROM span)
SELECT d.currency, d.rate_day,
       (SELECT q.rate FROM q WHERE q.currency = d.currency AND q.rate_day <= d.rate_day ORDER BY q.rate_day DESC LIMIT 1) AS rate,
       EXISTS (SELECT 1 FROM q WHERE q.currency = d.currency AND q.rate_day = d.rate_day) AS quoted
FROM days d
