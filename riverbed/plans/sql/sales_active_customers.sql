-- Active, new and retained customers per month, quarter and year, from each customer's orders.
{star_schema},
active AS (
  SELECT DISTINCT period, CAST(date_trunc(period, order_date) AS DATE) AS period_start, customer_key
  FROM fa, (VALUES ('month'), ('quarter'), ('year')) AS periods(period) WHERE order_date IS NOT NULL),
placed AS (
  SELECT *, min(period_start) OVER (PARTITION BY period, customer_key) AS first_start,
         lag(period_start) OVER (PARTITION BY period, customer_key ORDER BY period_start) AS last_start
  FROM active)
SELECT period, period_start, count(*) AS active_customers, count(*) FILTER (WHERE first_start = period_start) AS new_customers,
       count(*) FILTER (WHERE last_start + CASE period WHEN 'month' THEN INTERVAL 1 MONTH WHEN 'quarter' THEN INTERVAL 3 MONTH
                                                      ELSE INTERVAL 1 YEAR END = period_start) AS retained_customers
FROM placed GROUP BY 1, 2
