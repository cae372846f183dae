-- needs: shipment_features
SELECT order_id, versions, ingest_seq AS kept_ingest_seq, trim(current_status) AS kept_status,
    versions - 1 AS dropped
FROM latest
WHERE versions > 1
