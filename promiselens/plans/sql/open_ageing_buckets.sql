-- needs: shipment_features
SELECT lane_class, carrier,
    CASE WHEN shipment_ageing_days IS NULL THEN 'unknown'
         WHEN shipment_ageing_days <= 2 THEN '0-2 days'
         WHEN shipment_ageing_days <= 5 THEN '3-5 days'
         WHEN shipment_ageing_days <= 10 THEN '6-10 days'
         ELSE 'over 10 days' END AS ageing_bucket,
    count(*)::BIGINT AS open_shipments,
    count(*) FILTER (WHERE edd < DATE '2026-03-05')::BIGINT AS past_promise
FROM features WHERE is_open
GROUP BY 1, 2, 3
