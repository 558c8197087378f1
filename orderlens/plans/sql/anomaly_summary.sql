WITH threshold(t) AS ($revenue_threshold),
counts AS (
    SELECT count(*) AS n_rows,
           count(*) FILTER (100 * revenue_cents > (SELECT t FROM threshold)) AS n_revenue_outliers,
           count(*) FILTER (Days_To_Ship > 30) AS n_slow_ship,
           count(*) FILTER (Days_To_Ship < 0) AS n_negative_ship,
           count(*) FILTER (Is_Late = 1) AS n_late,
           count(*) - count(DISTINCT order_id) AS n_duplicate_ids
    FROM fact
)
SELECT n_rows, 31 AS n_columns, (SELECT round_even(t / 100, 0) / 100 FROM threshold) AS revenue_threshold,
       n_revenue_outliers, round_even(10000 * n_revenue_outliers / nullif(n_rows, 0), 0) / 100 AS revenue_outlier_pct,
       n_slow_ship, round_even(10000 * n_slow_ship / nullif(n_rows, 0), 0) / 100 AS slow_ship_pct,
       n_negative_ship,
       n_late, round_even(10000 * n_late / nullif(n_rows, 0), 0) / 100 AS late_pct,
       n_duplicate_ids
FROM counts
