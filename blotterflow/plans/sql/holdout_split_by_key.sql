-- uses: labelled
SELECT record_id, batch_id, bucket, bucket < 20 AS is_holdout FROM labelled
