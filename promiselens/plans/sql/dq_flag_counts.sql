-- needs: shipment_features
WITH measures AS (
    SELECT 'rows_in' AS measure, (SELECT count(*) FROM shipment_ledger) AS value
    UNION ALL SELECT 'rows_out', (SELECT count(*) FROM clean)
    UNION ALL SELECT 'duplicates_removed', (SELECT count(*) FROM shipment_ledger) - (SELECT count(*) FROM clean)
    UNION ALL SELECT f.flag, (SELECT count(*) FROM clean WHERE list_contains(string_split(dq_flags, ';'), f.flag))
    FROM (VALUES ('duplicate_order_id_dropped'), ('pickup_before_order_date'), ('delivery_before_pickup_date'),
                 ('invalid_customer_pincode'), ('high_value_order'), ('likely_data_entry_error_amount'),
                 ('not_yet_attempted')) f(flag)
    UNION ALL SELECT 'order_date_unparsed', count(*) FILTER (WHERE order_date IS NOT NULL AND order_d IS NULL) FROM parsed
    UNION ALL SELECT 'pickup_date_unparsed', count(*) FILTER (WHERE pickup_date IS NOT NULL AND pickup_d IS NULL) FROM parsed
    UNION ALL SELECT 'first_attempt_date_unparsed', count(*) FILTER (WHERE first_attempt_date IS NOT NULL AND first_attempt_d IS NULL) FROM parsed
    UNION ALL SELECT 'delivery_date_unparsed', count(*) FILTER (WHERE delivery_date IS NOT NULL AND delivery_d IS NULL) FROM parsed
    UNION ALL SELECT 'edd_unparsed', count(*) FILTER (WHERE edd IS NOT NULL AND edd_d IS NULL) FROM parsed
)
SELECT measure, value::BIGINT AS value FROM measures
