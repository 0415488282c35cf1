WITH firsts AS (
       SELECT file_name, record, MIN(export_day) AS first_day
       FROM shop_export_records GROUP BY 1, 2),
     fresh AS (
       SELECT file_name, first_day AS export_day, COUNT(*) AS new_records
       FROM firsts GROUP BY 1, 2),
     per_day AS (
       SELECT export_day, file_name, COUNT(*) AS records,
              MIN(exported_at) AS first_exported_at, MAX(exported_at) AS last_exported_at
       FROM shop_export_records GROUP BY 1, 2)
SELECT p.export_day, p.file_name, p.records::BIGINT AS records,
       COALESCE(f.new_records, 0)::BIGINT AS new_records,
       (p.records - COALESCE(f.new_records, 0))::BIGINT AS resent,
       p.first_exported_at, p.last_exported_at
FROM per_day p LEFT JOIN fresh f USING (export_day, file_name)
ORDER BY 1, 2
