SELECT CAST(paid_at AT TIME ZONE 'UTC' AS DATE) AS paid_date, payment_method,
       COUNT(*)::BIGINT AS payments, CAST(SUM(amount) AS DECIMAL(38, 2)) AS amount
FROM (SELECT DISTINCT * FROM shop_payments)
WHERE paid_at IS NOT NULL
GROUP BY 1, 2
