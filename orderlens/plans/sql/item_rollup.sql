SELECT * EXCLUDE (revenue_cents, freight_points) FROM line_totals
