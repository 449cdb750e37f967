-- uses: standardized
SELECT * FROM standardized
