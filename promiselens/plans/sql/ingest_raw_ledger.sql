SELECT order_id, ingest_seq, order_date, current_status,
    CASE WHEN order_id IS NULL THEN 'missing_order_id'
         WHEN NOT coalesce(regexp_full_match(trim(order_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}'), false)
              OR try_cast(trim(order_date) AS DATE) IS NULL THEN 'bad_order_date'
    END AS reject_reason
FROM shipment_ledger
