-- needs: shipment_features
SELECT date_trunc('week', order_date)::DATE AS week_start, count(*)::BIGINT AS delivered,
    count(*) FILTER (WHERE edd_met)::BIGINT AS edd_met,
    round_even(100.0::DOUBLE * count(*) FILTER (WHERE edd_met) / count(*), 1) AS adherence_pct
FROM features WHERE is_delivered AND order_date IS NOT NULL
GROUP BY 1
