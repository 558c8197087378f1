SELECT CASE WHEN isfinite(r) THEN round_even(10000 * r, 0) / 10000 END AS pearson_r
FROM (SELECT corr(review_score, Is_Late) AS r FROM fact)
