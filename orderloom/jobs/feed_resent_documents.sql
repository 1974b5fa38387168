-- Documents received more than once, with first and last receipt and whether all bodies are identical.
SELECT doc_id, CAST(count(*) AS BIGINT) AS receipts, min(received_at) AS first_received, max(received_at) AS last_received,
       count(DISTINCT body) = 1 AS same_body
FROM purchase_order_feed GROUP BY doc_id HAVING count(*) > 1
