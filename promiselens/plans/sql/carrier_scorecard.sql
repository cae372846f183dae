-- needs: shipment_features
WITH agg AS (
    SELECT carrier, count(*) AS volume,
        count(*) FILTER (WHERE is_delivered) AS delivered,
        count(*) FILTER (WHERE edd_met) AS met,
        avg(transit_actual_days) FILTER (WHERE is_delivered AND transit_actual_days IS NOT NULL) AS avg_transit,
        count(*) FILTER (WHERE has_ndr) AS ndr,
        count(*) FILTER (WHERE is_rto) AS rto,
        count(*) FILTER (WHERE is_lost) AS lost,
        count(*) FILTER (WHERE carrier_sla_breach) AS breach
    FROM features WHERE NOT is_open
    GROUP BY carrier
),
scored AS (
    SELECT carrier, volume::BIGINT AS volume,
        CASE WHEN delivered > 0 THEN round_even(100.0::DOUBLE * met / delivered, 1) END AS edd_adherence_pct,
        round_even(avg_transit, 2) AS avg_transit_days,
        round_even(100.0::DOUBLE * ndr / volume, 1) AS ndr_rate_pct,
        round_even(100.0::DOUBLE * rto / volume, 1) AS rto_rate_pct,
        round_even(100.0::DOUBLE * lost / volume, 1) AS lost_rate_pct,
        round_even(100.0::DOUBLE * breach / volume, 1) AS sla_breach_pct,
        round_even(100.0::DOUBLE * volume / sum(volume) OVER (), 1) AS volume_share_pct
    FROM agg
)
SELECT *, volume_share_pct > 40 AS concentration_risk FROM scored
