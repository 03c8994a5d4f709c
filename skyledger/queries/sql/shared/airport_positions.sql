-- uses: monitored_airports, flagged_positions
SELECT code AS airport_iata, name AS airport_name, p.*
FROM flagged_positions p
JOIN monitored_airports ON latitude BETWEEN south AND north AND longitude BETWEEN west AND east
