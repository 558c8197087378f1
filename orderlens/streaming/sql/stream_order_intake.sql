SELECT DISTINCT * FROM ($order_kpis)
