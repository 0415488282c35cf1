WITH l AS (SELECT DISTINCT * FROM shop_order_lines),
     r AS (SELECT DISTINCT * FROM shop_refunds),
     t AS (SELECT order_item_id, ROUND(quantity * unit_price * (1 - discount_pct), 2) AS line_total FROM l),
     s AS (SELECT order_item_id, SUM(refunded_amount) AS refunded FROM r GROUP BY 1)
SELECT t.order_item_id, CAST(t.line_total AS DECIMAL(38, 2)) AS line_total,
       CAST(s.refunded AS DECIMAL(38, 2)) AS refunded,
       CAST(s.refunded - t.line_total AS DECIMAL(38, 2)) AS excess
FROM t JOIN s USING (order_item_id)
WHERE s.refunded > t.line_total
