-- needs: shipment_features
SELECT order_id, ndr_reason, ndr_category, ndr_low_recovery_reason AS low_recovery, rto_reason FROM features
