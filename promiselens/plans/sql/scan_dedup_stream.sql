SELECT DISTINCT scan_id, order_id, status, scan_ts, received_ts, carrier, hub, ndr_reason
FROM status_scans
WHERE NOT ((epoch_us(received_ts) - epoch_us(scan_ts)) / 3600000000.0 > 48)
