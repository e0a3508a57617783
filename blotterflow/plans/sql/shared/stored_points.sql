-- uses: usable
SELECT * FROM usable WHERE source IN ('labelled', 'unlabelled')
