SELECT round_even(10000 * sum(1 - Is_Late) / count(Is_Late), 0) / 100 AS OnTime_Rate FROM fact
