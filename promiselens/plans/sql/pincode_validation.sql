-- needs: shipment_features
SELECT order_id, customer_pincode AS raw_pincode, customer_city,
    CASE WHEN trim(customer_pincode) IS NULL OR trim(customer_pincode) = '' THEN 'missing'
         WHEN lower(trim(customer_pincode)) = lower(trim(customer_city)) THEN 'city_name'
         ELSE 'malformed' END AS problem
FROM latest
WHERE NOT coalesce(regexp_full_match(trim(customer_pincode), '[0-9]{6}'), false)
