-- needs: shipment_features
SELECT lane_class, count(*)::BIGINT AS shipments,
    count(*) FILTER (WHERE is_delivered)::BIGINT AS delivered,
    count(*) FILTER (WHERE edd_met)::BIGINT AS edd_met,
    CASE WHEN count(*) FILTER (WHERE is_delivered) > 0 THEN
        round_even(100.0::DOUBLE * count(*) FILTER (WHERE edd_met) / count(*) FILTER (WHERE is_delivered), 2) END AS adherence_pct,
    round_even(100.0::DOUBLE * count(*) FILTER (WHERE is_rto) / count(*), 2) AS rto_pct,
    round_even(100.0::DOUBLE * count(*) FILTER (WHERE is_open) / count(*), 2) AS open_pct
FROM features
GROUP BY lane_class
