-- uses: score_stream as points, committed_versions as versions, predicted_categories
SELECT points.line_id, points.record_no, points.id, version_id, nb, sgd, pac, mbk
FROM points
JOIN (
    SELECT batch_id, max(version_id) AS version_id
    FROM (SELECT batch_id, max(received_at) AS closed_at FROM score_lines GROUP BY ALL)
    LEFT JOIN versions ON saved_at <= closed_at
    GROUP BY ALL
) USING (batch_id)
LEFT JOIN predicted_categories USING (row_id, version_id)
