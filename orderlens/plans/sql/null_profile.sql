WITH stored AS ($order_fact),
filled AS (UNPIVOT (SELECT count(COLUMNS(*)) FROM stored) ON COLUMNS(*) INTO NAME column_name VALUE n_filled),
counted AS (SELECT *, (SELECT count(*) FROM stored) AS n_rows FROM filled)
SELECT column_name, n_rows - n_filled AS n_null,
       round_even(10000 * n_null / nullif(n_rows, 0), 0) / 100 AS null_pct,
       CASE WHEN null_pct > 5 THEN 'flag' WHEN null_pct > 0 THEN 'warn' ELSE 'ok' END AS severity
FROM counted
