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
trend AS (
    SELECT customer_city, lane_class,
        CASE WHEN early_n >= 5 AND late_n >= 5 AND early_delivered > 0 AND late_delivered > 0 THEN round_even(
            round_even(100.0::DOUBLE * late_met / late_delivered, 1)
            - round_even(100.0::DOUBLE * early_met / early_delivered, 1), 1) END AS trend_delta
    FROM halves
),
agg AS (
    SELECT customer_city, lane_class, count(*) AS volume,
        count(*) FILTER (WHERE is_delivered) AS delivered,
        count(*) FILTER (WHERE edd_met) AS met,
        avg(transit_actual_days) FILTER (WHERE is_delivered AND transit_actual_days IS NOT NULL) AS avg_transit,
        quantile_cont(transit_actual_days::DOUBLE, 0.9) FILTER (WHERE is_delivered AND transit_actual_days IS NOT NULL) AS p90,
        count(*) FILTER (WHERE has_ndr) AS ndr,
        count(*) FILTER (WHERE is_rto) AS rto,
        count(*) FILTER (WHERE is_lost) AS lost
    FROM features
    WHERE NOT is_open AND customer_city IS NOT NULL
    GROUP BY customer_city, lane_class
),
scored AS (
    SELECT agg.customer_city, agg.lane_class, volume::BIGINT AS volume, delivered::BIGINT AS delivered,
        CASE WHEN delivered > 0 THEN round_even(100.0::DOUBLE * met / delivered, 1) END AS edd_adherence_pct,
        round_even(avg_transit, 2) AS avg_transit_days,
        p90 AS p90_transit_days,
        round_even(100.0::DOUBLE * ndr / volume, 1) AS ndr_rate_pct,
        round_even(100.0::DOUBLE * rto / volume, 1) AS rto_rate_pct,
        round_even(100.0::DOUBLE * lost / volume, 1) AS lost_rate_pct,
        trend.trend_delta
    FROM agg LEFT JOIN trend ON agg.customer_city = trend.customer_city AND agg.lane_class = trend.lane_class
),
health AS (
    SELECT *, round_even(0.45::DOUBLE * edd_adherence_pct + 0.25::DOUBLE * (100.0 - rto_rate_pct)
        + 0.20::DOUBLE * (100.0 - ndr_rate_pct) + 0.10::DOUBLE * (100.0 - lost_rate_pct), 1) AS health_score
    FROM scored
),
scorecard AS (
SELECT customer_city, lane_class, volume, delivered, edd_adherence_pct, avg_transit_days, p90_transit_days,
    ndr_rate_pct, rto_rate_pct, lost_rate_pct, health_score,
    CASE WHEN volume < 20 THEN 'Insufficient Sample'
         WHEN coalesce(edd_adherence_pct >= 90, false) THEN 'Best Performing'
         WHEN coalesce(trend_delta <= -8, false) THEN 'Deteriorating'
         WHEN coalesce(health_score < 75, false) OR coalesce(rto_rate_pct > 25, false) THEN 'Intervention Required'
         ELSE 'Watch' END AS lane_status
FROM health
),
delivered_rows AS (
    SELECT customer_city, lane_class, transit_actual_days FROM features
    WHERE NOT is_open AND customer_city IS NOT NULL AND is_delivered AND transit_actual_days IS NOT NULL
),
p90 AS (
    SELECT customer_city, lane_class, quantile_cont(transit_actual_days::DOUBLE, 0.9) AS p90_transit_days
    FROM delivered_rows GROUP BY customer_city, lane_class
),
base AS (
    SELECT s.customer_city, s.lane_class, s.delivered, p.p90_transit_days, sla.transit_sla_days AS current_sla_days,
        sla.max_edd_days AS ceiling, ceil(greatest(0, p.p90_transit_days - sla.transit_sla_days))::INT AS raw
    FROM scorecard s
    JOIN p90 p ON s.customer_city = p.customer_city AND s.lane_class = p.lane_class
    LEFT JOIN sla_policy sla ON s.lane_class = sla.lane_class
    WHERE s.lane_status <> 'Insufficient Sample' AND s.edd_adherence_pct IS NOT NULL AND s.edd_adherence_pct < 90
      AND s.delivered >= 20
),
padded AS (
    SELECT *, current_sla_days + least(raw, 2) > ceiling AS ceiling_cut,
        CASE WHEN current_sla_days + least(raw, 2) > ceiling THEN greatest(0, ceiling - current_sla_days)
             ELSE least(raw, 2) END::INT AS padding_days
    FROM base
),
recs AS (
    SELECT customer_city, lane_class, delivered, p90_transit_days, current_sla_days, padding_days,
        (current_sla_days + padding_days)::INT AS new_sla_days,
        raw > 2 OR coalesce(ceiling_cut, false) AS manual_review,
        coalesce(p90_transit_days > current_sla_days + padding_days, false) AS watchlist_candidate
    FROM padded
),
bt AS (
    SELECT r.customer_city, r.lane_class, count(*) AS n,
        count(*) FILTER (WHERE d.transit_actual_days <= r.current_sla_days) AS cur,
        count(*) FILTER (WHERE d.transit_actual_days <= r.new_sla_days) AS proj
    FROM recs r JOIN delivered_rows d ON r.customer_city = d.customer_city AND r.lane_class = d.lane_class
    GROUP BY r.customer_city, r.lane_class
)
SELECT customer_city, lane_class,
    round_even(100.0::DOUBLE * cur / n, 1) AS current_meets_pct,
    round_even(100.0::DOUBLE * proj / n, 1) AS projected_meets_pct,
    round_even(round_even(100.0::DOUBLE * proj / n, 1) - round_even(100.0::DOUBLE * cur / n, 1), 1) AS lift_pp
FROM bt
