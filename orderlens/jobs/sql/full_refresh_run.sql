SELECT 1 AS step_no, 'order_fact' AS step, 1 AS attempt, count(*) AS n_rows, 31 AS n_columns FROM fact
UNION ALL SELECT 2, 'quality_report', 2, count(*), 5 FROM ($quality_report)
UNION ALL SELECT 3, 'insight_report', 2, count(*), 4 FROM ($insight_report)
UNION ALL SELECT 4, 'date_dimension', 2, DATE '2018-10-31' - DATE '2016-09-01' + 1, 12
