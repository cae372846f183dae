-- needs: shipment_features
WITH closed AS (
    SELECT order_id, customer_pincode, is_delivered, edd_met, has_ndr, is_rto, is_lost
    FROM features WHERE NOT is_open AND customer_pincode IS NOT NULL
),
placed AS (
    SELECT closed.*, left(customer_pincode, digits::INT) AS area FROM closed, range(1, 7) r(digits)
),
areas AS (
    SELECT area, count(*) AS volume, count(*) FILTER (WHERE is_delivered) AS delivered,
        count(*) FILTER (WHERE edd_met) AS met, count(*) FILTER (WHERE has_ndr) AS ndr,
        count(*) FILTER (WHERE is_rto) AS rto, count(*) FILTER (WHERE is_lost) AS lost
    FROM placed GROUP BY area HAVING count(*) >= 20
),
own AS (
    SELECT order_id, arg_max(area, length(area)) AS area FROM placed JOIN areas USING (area) GROUP BY order_id
),
assigned AS (SELECT area, count(*) AS assigned FROM own GROUP BY area),
rates AS (
    SELECT area, assigned, volume, delivered,
        CASE WHEN delivered > 0 THEN round_even(100.0::DOUBLE * met / delivered, 1) END AS edd_adherence_pct,
        round_even(100.0::DOUBLE * ndr / volume, 1) AS ndr_rate_pct,
        round_even(100.0::DOUBLE * rto / volume, 1) AS rto_rate_pct,
        round_even(100.0::DOUBLE * lost / volume, 1) AS lost_rate_pct
    FROM areas JOIN assigned USING (area)
)
SELECT *, 0.45::DOUBLE * edd_adherence_pct + 0.25::DOUBLE * (100.0 - rto_rate_pct)
    + 0.20::DOUBLE * (100.0 - ndr_rate_pct) + 0.10::DOUBLE * (100.0 - lost_rate_pct) AS health_score
FROM rates
