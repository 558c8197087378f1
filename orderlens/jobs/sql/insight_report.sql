WITH figures(insight, item, metric, figure) AS (
    SELECT 'top_states', customer_state, metric, figure
    FROM ($top_states) UNPIVOT INCLUDE NULLS (figure FOR metric IN (Order_Volume, Avg_Review, rank))
    UNION ALL
    SELECT 'on_time_rate', 'all', metric, figure
    FROM ($on_time_rate) UNPIVOT INCLUDE NULLS (figure FOR metric IN (OnTime_Rate))
    UNION ALL
    SELECT 'on_time_by_category', product_category_name_english, metric, figure
    FROM ($on_time_by_category) UNPIVOT INCLUDE NULLS (figure FOR metric IN (OnTime_Rate, rank))
    UNION ALL
    SELECT 'ship_speed_by_seller_state', side || ':' || seller_state, metric, figure
    FROM ($ship_speed_by_seller_state) UNPIVOT INCLUDE NULLS (figure FOR metric IN (Avg_Days_To_Ship, rank))
    UNION ALL
    SELECT 'revenue_by_category', product_category_name_english, metric, figure
    FROM ($revenue_by_category) UNPIVOT INCLUDE NULLS (figure FOR metric IN (Total_Revenue, rank))
    UNION ALL
    SELECT 'late_rate_by_category', product_category_name_english, metric, figure
    FROM ($late_rate_by_category) UNPIVOT INCLUDE NULLS (figure FOR metric IN (Late_Count, Total, Late_Rate_Pct, rank))
    UNION ALL
    SELECT 'review_late_correlation', 'all', metric, figure
    FROM ($review_late_correlation) UNPIVOT INCLUDE NULLS (figure FOR metric IN (pearson_r))
    UNION ALL
    SELECT 'review_by_lateness', Is_Late::VARCHAR, metric, figure
    FROM ($review_by_lateness) UNPIVOT INCLUDE NULLS (figure FOR metric IN (Avg_Review_Score, "Count"))
    UNION ALL
    SELECT 'payment_breakdown', payment_type, metric, figure
    FROM ($payment_breakdown) UNPIVOT INCLUDE NULLS (figure FOR metric IN (Order_Count, Avg_Revenue, rank))
    UNION ALL
    SELECT 'monthly_orders', Period, metric, figure
    FROM ($monthly_orders) UNPIVOT INCLUDE NULLS (figure FOR metric IN (Order_Count, Is_Peak))
    UNION ALL
    SELECT 'freight_by_category', product_category_name_english, metric, figure
    FROM ($freight_by_category) UNPIVOT INCLUDE NULLS (figure FOR metric IN (Freight_Pct, rank))
    UNION ALL
    SELECT 'speed_distribution', Bucket, metric, figure
    FROM ($speed_distribution) UNPIVOT INCLUDE NULLS (figure FOR metric IN ("Count", Pct, "position"))
)
SELECT * FROM figures
