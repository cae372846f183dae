-- needs: shipment_features
WITH elig AS (
    SELECT lane_class, date_trunc('month', order_date)::DATE AS month, carrier, count(*)::DOUBLE AS n,
        round_even(100.0::DOUBLE * count(*) FILTER (WHERE edd_met) / count(*) FILTER (WHERE is_delivered), 1) AS adh
    FROM features WHERE NOT is_open AND order_date IS NOT NULL GROUP BY ALL
    HAVING count(*) >= 30 AND count(*) FILTER (WHERE is_delivered) > 0
),
picked AS (
    SELECT lane_class, month, first(carrier ORDER BY adh DESC, carrier) AS best, first(carrier ORDER BY adh, carrier) AS worst
    FROM elig GROUP BY ALL HAVING best <> worst
),
pairs AS (
    SELECT p.*, back, b.adh / 100.0::DOUBLE AS p1, b.n AS n1, w.adh / 100.0::DOUBLE AS p2, w.n AS n2
    FROM picked p CROSS JOIN (VALUES (0), (1)) t(back)
    JOIN elig b ON b.lane_class = p.lane_class AND b.carrier = p.best AND b.month = p.month - to_months(back)
    JOIN elig w ON w.lane_class = p.lane_class AND w.carrier = p.worst AND w.month = p.month - to_months(back)
),
z AS (
    SELECT *, sqrt(pooled * (1 - pooled) * (1 / n1 + 1 / n2)) AS se
    FROM (SELECT *, (p1 * n1 + p2 * n2) / (n1 + n2) AS pooled FROM pairs)
),
-- two-sided normal tail from the Abramowitz-Stegun 7.1.26 erf approximation
x AS (SELECT *, CASE WHEN se = 0 THEN 0 ELSE abs(p1 - p2) / se / sqrt(2.0::DOUBLE) END AS xx FROM z),
r AS (
    SELECT *, round_even(((p1 - p2) * 100)::VARCHAR::DECIMAL(38, 20), 1)::DOUBLE AS gap,
        CASE WHEN se = 0 THEN 1 ELSE round_even((tt * (0.254829592::DOUBLE + tt * (-0.284496736::DOUBLE + tt * (1.421413741::DOUBLE
            + tt * (-1.453152027::DOUBLE + tt * 1.061405429::DOUBLE)))) * exp(-xx * xx))::VARCHAR::DECIMAL(38, 20), 4)::DOUBLE END AS p
    FROM (SELECT *, 1 / (1 + 0.3275911::DOUBLE * xx) AS tt FROM x)
)
SELECT a.lane_class, a.month, a.best AS best_carrier, a.worst AS worst_carrier, a.gap AS gap_pp, a.p AS p_value,
    q.gap AS prior_gap_pp, q.p AS prior_p_value,
    coalesce(a.p < 0.05 AND q.p < 0.05 AND a.gap >= 8 AND q.gap >= 8, false) AS sustained
FROM (SELECT * FROM r WHERE back = 0) a
LEFT JOIN (SELECT * FROM r WHERE back = 1) q ON q.lane_class = a.lane_class AND q.month = a.month
