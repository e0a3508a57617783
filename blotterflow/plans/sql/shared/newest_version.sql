SELECT max(version_id) AS version_id FROM model_versions WHERE is_committed
