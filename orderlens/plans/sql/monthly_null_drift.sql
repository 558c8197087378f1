WITH months AS (
    SELECT make_date(Purchase_Year, Purchase_Month_Num, 1) AS first_day, count(*) AS n_rows, count(COLUMNS(*))
    FROM ($order_fact)
    WHERE Purchase_Year IS NOT NULL
    GROUP BY 1
),
shares AS (
    SELECT first_day, column_name, n_rows, n_rows - n_filled AS n_null,
           round_even(10000 * n_null / n_rows, 0) / 100 AS null_pct
    FROM (UNPIVOT months ON COLUMNS(* EXCLUDE (first_day, n_rows)) INTO NAME column_name VALUE n_filled)
)
SELECT strftime(s.first_day, '%Y-%m') AS Period, s.column_name, s.n_rows, s.n_null, s.null_pct,
       p.null_pct AS previous_null_pct, s.null_pct > 5 AS flagged
FROM shares s
LEFT JOIN shares p ON p.column_name = s.column_name AND p.first_day + INTERVAL 1 MONTH = s.first_day
