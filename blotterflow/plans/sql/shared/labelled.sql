-- uses: usable
SELECT *, (('0x' || md5('0:' || record_id)[:8])::BIGINT % 100)::INT AS bucket
FROM usable
WHERE source = 'labelled'
