-- needs: shipment_features
WITH delivered_rows AS (
    SELECT * FROM features
    WHERE NOT is_open AND customer_city IS NOT NULL AND is_delivered
      AND edd_days_promised IS NOT NULL AND order_to_delivery_days IS NOT NULL
)
SELECT customer_city, lane_class, count(*)::BIGINT AS delivered,
    quantile_cont(edd_days_promised, 0.5)::DOUBLE AS promised_p50,
    quantile_cont(edd_days_promised, 0.9)::DOUBLE AS promised_p90,
    quantile_cont(order_to_delivery_days, 0.5)::DOUBLE AS actual_p50,
    quantile_cont(order_to_delivery_days, 0.9)::DOUBLE AS actual_p90,
    round_even(100.0::DOUBLE * count(*) FILTER (WHERE order_to_delivery_days <= edd_days_promised) / count(*), 1)
        AS within_promise_pct
FROM delivered_rows
GROUP BY 1, 2
