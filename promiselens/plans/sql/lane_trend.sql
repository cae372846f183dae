-- needs: shipment_features
WITH ranked AS (
    SELECT customer_city, lane_class, is_delivered, edd_met,
        row_number() OVER (PARTITION BY customer_city, lane_class ORDER BY order_date NULLS LAST, order_id) AS rn,
        count(*) OVER (PARTITION BY customer_city, lane_class) AS n
    FROM features
    WHERE NOT is_open AND customer_city IS NOT NULL
),
halves AS (
    SELECT customer_city, lane_class, n,
        count(*) FILTER (WHERE rn <= n // 2) AS early_n,
        count(*) FILTER (WHERE rn > n // 2) AS late_n,
        count(*) FILTER (WHERE rn <= n // 2 AND is_delivered) AS early_delivered,
        count(*) FILTER (WHERE rn <= n // 2 AND edd_met) AS early_met,
        count(*) FILTER (WHERE rn > n // 2 AND is_delivered) AS late_delivered,
        count(*) FILTER (WHERE rn > n // 2 AND edd_met) AS late_met
    FROM ranked
    GROUP BY customer_city, lane_class, n
),
pcts AS (
    SELECT *,
        CASE WHEN early_delivered > 0 THEN round_even(100.0::DOUBLE * early_met / early_delivered, 1) END AS early_pct,
        CASE WHEN late_delivered > 0 THEN round_even(100.0::DOUBLE * late_met / late_delivered, 1) END AS late_pct
    FROM halves
)
SELECT customer_city, lane_class, n::BIGINT AS n, early_pct, late_pct,
    CASE WHEN early_n >= 5 AND late_n >= 5 THEN round_even(late_pct - early_pct, 1) END AS trend_delta
FROM pcts
