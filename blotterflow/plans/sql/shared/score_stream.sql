-- uses: usable
SELECT * FROM usable WHERE source = 'score'
