-- needs: shipment_features
SELECT lane_class, current_status, count(*)::BIGINT AS open_rows,
    count(*) FILTER (WHERE edd < DATE '2026-03-05')::BIGINT AS past_edd,
    quantile_cont(shipment_ageing_days::DOUBLE, 0.5) AS median_age_days
FROM features WHERE is_open
GROUP BY lane_class, current_status
