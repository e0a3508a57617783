SELECT version_id, saved_at, row_number() OVER (ORDER BY version_id DESC) AS age
FROM model_versions
WHERE is_committed
