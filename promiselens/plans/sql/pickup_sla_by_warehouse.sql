-- needs: shipment_features
SELECT warehouse_city, carrier, date_trunc('week', order_date)::DATE AS week_start,
    count(*)::BIGINT AS picked_up,
    count(*) FILTER (WHERE pickup_sla_breach)::BIGINT AS pickup_breaches,
    round_even(100.0::DOUBLE * count(*) FILTER (WHERE pickup_sla_breach) / count(*), 1) AS breach_pct,
    max(order_to_pickup_days)::INT AS max_pickup_days
FROM features WHERE pickup_date IS NOT NULL AND order_date IS NOT NULL
GROUP BY 1, 2, 3
