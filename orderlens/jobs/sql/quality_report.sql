SELECT 'null_profile' AS section, column_name, severity AS item, metric, figure
FROM (SELECT column_name, severity, n_null::DOUBLE AS n_null, null_pct FROM ($null_profile))
     UNPIVOT INCLUDE NULLS (figure FOR metric IN (n_null, null_pct))
UNION ALL
SELECT 'category_profile', column_name, value, metric, figure
FROM (SELECT column_name, value, n::DOUBLE AS n, pct FROM ($category_profile))
     UNPIVOT INCLUDE NULLS (figure FOR metric IN (n, pct))
UNION ALL
SELECT 'numeric_profile', column_name, NULL, metric, figure
FROM ($numeric_profile) UNPIVOT INCLUDE NULLS (figure FOR metric IN ("min", "max", mean, median))
UNION ALL
SELECT 'anomaly_summary', NULL, NULL, metric, figure
FROM (SELECT COLUMNS(*)::DOUBLE FROM ($anomaly_summary)) UNPIVOT INCLUDE NULLS (figure FOR metric IN (COLUMNS(*)))
