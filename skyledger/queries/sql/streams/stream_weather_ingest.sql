-- uses: ingest_metar
SELECT * FROM ingest_metar
