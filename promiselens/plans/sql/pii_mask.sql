-- needs: shipment_features
SELECT order_id,
    upper(substr(sha256(order_id::VARCHAR), 1, 10)) AS shipment_uid,
    CASE WHEN trim(customer_name) IS NULL OR trim(customer_name) = '' THEN 'N/A'
         ELSE substr(trim(customer_name), 1, 1) || '*** C***' END AS customer_name_masked,
    CASE WHEN customer_phone IS NULL OR length(customer_phone) < 4 THEN 'XXXXXXXXXX'
         ELSE 'XXXXXX' || right(customer_phone, 4) END AS customer_phone_masked,
    '[REDACTED - ' || coalesce(customer_city, '') || ']' AS customer_address_masked
FROM latest
