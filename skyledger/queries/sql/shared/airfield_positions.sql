-- uses: flagged_positions
SELECT airport_iata, p.*
FROM flagged_positions p
JOIN airfield_boxes ON latitude BETWEEN lat_min AND lat_max AND longitude BETWEEN lon_min AND lon_max
