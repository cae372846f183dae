-- needs: shipment_features
WITH cl AS (
    SELECT carrier, lane_class, count(*) AS volume,
        CASE WHEN count(*) FILTER (WHERE is_delivered) > 0 THEN
            round_even(100.0::DOUBLE * count(*) FILTER (WHERE edd_met) / count(*) FILTER (WHERE is_delivered), 1) END AS adh
    FROM features WHERE NOT is_open GROUP BY carrier, lane_class
),
classes AS (SELECT DISTINCT lane_class FROM cl),
elig AS (SELECT * FROM cl WHERE volume >= 30),
stats AS (
    SELECT lane_class, count(*) AS n_elig, sum(volume) AS elig_volume FROM elig GROUP BY lane_class
),
best AS (
    SELECT lane_class, carrier, volume, adh FROM (
        SELECT *, row_number() OVER (PARTITION BY lane_class ORDER BY adh DESC, carrier) AS rk FROM elig WHERE adh IS NOT NULL
    ) WHERE rk = 1
),
worst AS (
    SELECT lane_class, carrier, volume, adh FROM (
        SELECT *, row_number() OVER (PARTITION BY lane_class ORDER BY adh ASC, carrier) AS rk FROM elig WHERE adh IS NOT NULL
    ) WHERE rk = 1
),
t AS (
    SELECT c.lane_class, coalesce(s.n_elig, 0) >= 2 AS enough, s.elig_volume,
        b.carrier AS best_carrier, w.carrier AS worst_carrier,
        b.adh / 100.0::DOUBLE AS p1, w.adh / 100.0::DOUBLE AS p2, b.volume::DOUBLE AS n1, w.volume::DOUBLE AS n2
    FROM classes c LEFT JOIN stats s ON c.lane_class = s.lane_class
    LEFT JOIN best b ON c.lane_class = b.lane_class LEFT JOIN worst w ON c.lane_class = w.lane_class
),
z AS (
    SELECT *, (p1 * n1 + p2 * n2) / (n1 + n2) AS pooled FROM t WHERE NOT enough OR best_carrier <> worst_carrier
),
z2 AS (
    SELECT *, sqrt(pooled * (1.0::DOUBLE - pooled) * (1.0::DOUBLE / n1 + 1.0::DOUBLE / n2)) AS se FROM z
),
z3 AS (
    SELECT *, CASE WHEN se = 0 THEN 0.0::DOUBLE ELSE (p1 - p2) / se END AS zr FROM z2
),
-- two-sided normal tail from the Abramowitz-Stegun 7.1.26 erf approximation
z4 AS (
    SELECT *, 1.0::DOUBLE / (1.0::DOUBLE + 0.3275911::DOUBLE * (abs(zr) / sqrt(2.0::DOUBLE))) AS tt, abs(zr) / sqrt(2.0::DOUBLE) AS xx FROM z3
),
r AS (
    SELECT lane_class, enough,
        CASE WHEN enough THEN best_carrier END AS best_carrier,
        CASE WHEN enough THEN worst_carrier END AS worst_carrier,
        CASE WHEN enough THEN round_even(zr::VARCHAR::DECIMAL(38, 20), 3)::DOUBLE END AS z,
        CASE WHEN enough THEN CASE WHEN se = 0 THEN 1.0::DOUBLE ELSE round_even((
            tt * (0.254829592::DOUBLE + tt * (-0.284496736::DOUBLE + tt * (1.421413741::DOUBLE + tt * (-1.453152027::DOUBLE + tt * 1.061405429::DOUBLE))))
            * exp(-xx * xx))::VARCHAR::DECIMAL(38, 20), 4)::DOUBLE END END AS p_value,
        CASE WHEN enough THEN round_even(((p1 - p2) * 100.0::DOUBLE)::VARCHAR::DECIMAL(38, 20), 1)::DOUBLE END AS gap_pp,
        least(n2, 0.2::DOUBLE * elig_volume) AS shift, elig_volume
    FROM z4
)
SELECT lane_class, best_carrier, worst_carrier, z, p_value, gap_pp,
    CASE WHEN NOT enough THEN 'insufficient' WHEN p_value < 0.05 AND gap_pp >= 8 THEN 'shift' ELSE 'no_change' END AS status,
    CASE WHEN NOT enough THEN NULL WHEN p_value < 0.05 AND gap_pp >= 8 THEN floor(shift)::BIGINT ELSE 0 END::BIGINT AS shift_volume,
    CASE WHEN enough AND p_value < 0.05 AND gap_pp >= 8 THEN round_even((gap_pp * shift / elig_volume)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE
         ELSE 0.0::DOUBLE END AS expected_impact_pp
FROM r
