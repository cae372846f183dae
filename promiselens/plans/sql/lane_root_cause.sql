-- needs: shipment_features
WITH closed AS (SELECT * FROM features WHERE NOT is_open AND customer_city IS NOT NULL),
base AS (
    SELECT customer_city, lane_class, count(*) AS closed, count(*) FILTER (WHERE has_ndr) AS ndr
    FROM closed GROUP BY customer_city, lane_class
),
reasons AS (
    SELECT customer_city, lane_class, ndr_reason,
        row_number() OVER (PARTITION BY customer_city, lane_class ORDER BY count(*) DESC, ndr_reason) AS rk
    FROM closed WHERE has_ndr GROUP BY customer_city, lane_class, ndr_reason
),
carriers AS (
    SELECT customer_city, lane_class, carrier, count(*) AS rows, count(*) FILTER (WHERE edd_met) AS met,
        row_number() OVER (PARTITION BY customer_city, lane_class
                           ORDER BY count(*) FILTER (WHERE edd_met)::DOUBLE / count(*), carrier) AS rk
    FROM closed GROUP BY customer_city, lane_class, carrier
)
SELECT b.customer_city, b.lane_class,
    round_even(100.0::DOUBLE * b.ndr / b.closed, 1) AS ndr_share_pct,
    r.ndr_reason AS top_ndr_reason,
    c.carrier AS worst_carrier,
    round_even(100.0::DOUBLE * c.met / c.rows, 1) AS worst_carrier_pct
FROM base b
LEFT JOIN reasons r ON b.customer_city = r.customer_city AND b.lane_class = r.lane_class AND r.rk = 1
LEFT JOIN carriers c ON b.customer_city = c.customer_city AND b.lane_class = c.lane_class AND c.rk = 1
