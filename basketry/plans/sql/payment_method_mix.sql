WITH p AS (SELECT DISTINCT * FROM shop_payments),
     a AS (
       SELECT date_trunc('month', paid_at AT TIME ZONE 'UTC')::DATE AS month, payment_method,
              COUNT(*) AS payments, SUM(amount) AS amount
       FROM p WHERE paid_at IS NOT NULL GROUP BY 1, 2),
     u AS (SELECT *, CAST(amount * 100 AS HUGEINT) AS au,
                  CAST(SUM(amount) OVER (PARTITION BY month) * 100 AS HUGEINT) AS tu
           FROM a)
SELECT month, payment_method, payments::BIGINT AS payments, CAST(amount AS DECIMAL(38, 2)) AS amount,
       CASE WHEN tu = 0 THEN NULL
            ELSE CAST(CAST(sign(au) * sign(tu) * ((20 * abs(100 * au) + abs(tu)) // (2 * abs(tu)))
                           AS DECIMAL(38, 0)) * 0.1 AS DECIMAL(38, 1)) END AS amount_share_pct
FROM u
ORDER BY 1, 2
