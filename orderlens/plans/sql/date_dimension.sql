WITH purchases AS (
    SELECT *, date_trunc('month', purchased_at) AS month FROM timed_orders WHERE purchased_at NOTNULL
),
times AS (
    SELECT t
    FROM (SELECT *, unnest([purchased_at, approved_at, handed_over_at, delivered_at, promised_at]) AS t FROM purchases)
    WHERE floor(date_diff('second', purchased_at, t) / 86400) BETWEEN 0 AND 366
      AND abs(date_diff('month', month, (SELECT quantile_disc(month, 0.5) FROM purchases))) <= 240
),
days AS (
    SELECT unnest(generate_series(date_trunc('month', min(t)), last_day(max(t)), INTERVAL 1 DAY))::DATE AS d FROM times
)
SELECT strftime(d, '%Y-%m-%d') AS "Date", year(d)::INT AS "Year", month(d)::INT AS Month_Num,
       monthname(d) AS Month_Name, quarter(d)::INT AS "Quarter", 'Q' || quarter(d) || ' ' || year(d) AS Quarter_Label,
       weekofyear(d)::INT AS Week_Num, dayname(d) AS Day_Name, day(d)::INT AS Day_Num,
       (isodow(d) >= 6)::INT AS Is_Weekend, (day(d) = 1)::INT AS Is_Month_Start, (day(d + 1) = 1)::INT AS Is_Month_End
FROM days
