-- needs: shipment_features
SELECT carrier, lane_class, count(*)::BIGINT AS volume,
    count(*) FILTER (WHERE is_delivered)::BIGINT AS delivered,
    CASE WHEN count(*) FILTER (WHERE is_delivered) > 0 THEN
        round_even(100.0::DOUBLE * count(*) FILTER (WHERE edd_met) / count(*) FILTER (WHERE is_delivered), 1) END AS edd_adherence_pct,
    round_even(100.0::DOUBLE * count(*) FILTER (WHERE is_rto) / count(*), 1) AS rto_rate_pct,
    round_even(avg(transit_actual_days) FILTER (WHERE is_delivered AND transit_actual_days IS NOT NULL), 2) AS avg_transit_days
FROM features WHERE NOT is_open
GROUP BY carrier, lane_class
