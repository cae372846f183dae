-- needs: shipment_features
WITH q AS (
    SELECT quantile_cont(package_amount::DOUBLE, 0.25) AS q1, quantile_cont(package_amount::DOUBLE, 0.75) AS q3,
        count(package_amount) AS n
    FROM latest
)
SELECT q1, q3, q3 - q1 AS iqr, q3 + 3 * (q3 - q1) AS upper_fence,
    (SELECT count(*) FROM latest WHERE package_amount > q3 + 3 * (q3 - q1))::BIGINT AS n_high_value,
    (SELECT count(*) FROM latest WHERE package_amount > 15000)::BIGINT AS n_entry_error,
    n::BIGINT AS n
FROM q
