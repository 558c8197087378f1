SELECT order_id, review_score, Satisfaction_Label FROM latest_reviews
