-- needs: shipment_features
SELECT order_id, ingest_seq, current_status, delivery_date, updated_at, versions::BIGINT AS versions FROM latest
