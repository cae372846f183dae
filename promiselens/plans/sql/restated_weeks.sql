WITH states AS (
  SELECT s.state, l.order_id, l.ingest_seq, l.current_status, l.order_date, l.delivery_date, l.edd
  FROM shipment_ledger l
  JOIN (VALUES ('before', TIMESTAMPTZ '2026-02-26 00:00:00+00'), ('after', TIMESTAMPTZ '2026-03-05 00:00:00+00')) s(state, until)
    ON l.updated_at::TIMESTAMPTZ < s.until
  QUALIFY row_number() OVER (PARTITION BY s.state, l.order_id ORDER BY l.ingest_seq DESC) = 1
), dated AS (
  SELECT state, order_id, ingest_seq, trim(current_status) = 'Delivered' AS delivered,
    CASE WHEN regexp_full_match(trim(order_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(trim(order_date) AS DATE) END AS ordered,
    CASE WHEN regexp_full_match(trim(delivery_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(trim(delivery_date) AS DATE) END AS arrived,
    CASE WHEN regexp_full_match(trim(edd), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(trim(edd) AS DATE) END AS promised
  FROM states
), changed AS (
  SELECT a.order_id FROM states a LEFT JOIN states b ON b.state = 'before' AND b.order_id = a.order_id
  WHERE a.state = 'after' AND b.ingest_seq IS DISTINCT FROM a.ingest_seq
), counted AS (
  SELECT date_trunc('week', ordered)::DATE AS week_start,
    count(*) FILTER (state = 'before') AS shipments_before,
    count(*) FILTER (state = 'after') AS shipments_after,
    count(*) FILTER (state = 'before' AND delivered) AS delivered_before,
    count(*) FILTER (state = 'after' AND delivered) AS delivered_after,
    count(*) FILTER (state = 'before' AND delivered AND arrived <= promised) AS met_before,
    count(*) FILTER (state = 'after' AND delivered AND arrived <= promised) AS met_after,
    count(DISTINCT order_id) FILTER (order_id IN (SELECT order_id FROM changed)) AS changed_shipments
  FROM dated GROUP BY 1
)
SELECT week_start, shipments_before, shipments_after,
  CASE WHEN delivered_before > 0 THEN round_even(100.0::DOUBLE * met_before / delivered_before, 1) END AS adherence_before,
  CASE WHEN delivered_after > 0 THEN round_even(100.0::DOUBLE * met_after / delivered_after, 1) END AS adherence_after,
  changed_shipments
FROM counted
