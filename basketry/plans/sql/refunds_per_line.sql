SELECT order_item_id, COUNT(*)::BIGINT AS refund_rows,
       CAST(SUM(refunded_amount) AS DECIMAL(38, 2)) AS refunded_amount
FROM (SELECT DISTINCT * FROM shop_refunds)
GROUP BY 1
