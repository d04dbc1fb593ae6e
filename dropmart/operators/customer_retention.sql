-- Customers per month of first order and later month in which they ordered, over the merged headers.
WITH merged AS (
SELECT order_id, user_id, store_id, driver_id, created_at, address_text, paid_at,
       delivery_started_at, delivered_at, canceled_at, payment_type, order_discount,
       order_cancellation_reason, delivery_cost
FROM order_header h
WHERE NOT EXISTS (SELECT 1 FROM order_export e WHERE e.order_id = h.order_id)
UNION ALL
SELECT DISTINCT order_id, user_id, store_id, driver_id, created_at, address_text, paid_at,
       delivery_started_at, delivered_at, canceled_at, payment_type, order_discount,
       order_cancellation_reason, delivery_cost
FROM order_export WHERE order_id IS NOT NULL
),
active AS (
    SELECT DISTINCT user_id, date_trunc('month', created_at)::DATE AS month
    FROM merged WHERE user_id IS NOT NULL AND created_at IS NOT NULL
),
cohorts AS (SELECT user_id, min(month) AS cohort FROM active GROUP BY user_id),
sizes AS (SELECT cohort, count(*) AS customers FROM cohorts GROUP BY cohort)
SELECT year(cohort)::INT AS cohort_year, month(cohort)::INT AS cohort_month,
       date_diff('month', cohort, month)::INT AS months_after,
       any_value(customers) AS cohort_customers, count(*) AS active_customers,
       count(*) / any_value(customers)::DOUBLE AS retention
FROM active JOIN cohorts USING (user_id) JOIN sizes USING (cohort)
GROUP BY cohort, month
