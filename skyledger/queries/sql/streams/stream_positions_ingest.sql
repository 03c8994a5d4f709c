-- uses: ingest_state_vectors
SELECT * FROM ingest_state_vectors
