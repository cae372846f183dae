-- needs: shipment_features
WITH scoped AS (
    SELECT customer_city, lane_class,
        (is_delivered AND coalesce(delivery_date > edd, false)) OR is_rto OR is_lost OR is_open AS breached
    FROM features WHERE edd <= DATE '2026-02-28' AND customer_city IS NOT NULL
),
lanes AS (
    SELECT customer_city, lane_class, count(*) AS volume, count(*) FILTER (WHERE breached) AS breaches,
        round_even(100.0::DOUBLE * count(*) FILTER (WHERE breached) / count(*), 1) AS breach_pct
    FROM scoped GROUP BY customer_city, lane_class HAVING count(*) >= 3
),
ranked AS (
    SELECT *, row_number() OVER (ORDER BY breaches DESC, breach_pct DESC, customer_city, lane_class) AS rk FROM lanes
)
SELECT rk::INT AS rank, customer_city, lane_class, volume::BIGINT AS volume, breaches::BIGINT AS breaches, breach_pct
FROM ranked WHERE rk <= 20
