-- The seven monitored airports and their areas.
SELECT code, name, south::DOUBLE AS south, north::DOUBLE AS north, west::DOUBLE AS west, east::DOUBLE AS east
FROM (VALUES ('EWR', 'Newark Liberty International', 40.3, 41.2, -74.6, -73.7),
             ('ORD', 'Chicago O''Hare International', 41.6, 42.3, -88.2, -87.5),
             ('SFO', 'San Francisco International', 37.3, 37.9, -122.6, -122.0),
             ('JFK', 'John F Kennedy International', 40.4, 41.0, -74.1, -73.6),
             ('LAX', 'Los Angeles International', 33.6, 34.3, -118.7, -118.1),
             ('ATL', 'Hartsfield-Jackson Atlanta', 33.4, 34.1, -84.8, -84.2),
             ('DFW', 'Dallas Fort Worth International', 32.6, 33.3, -97.4, -96.8)
     ) AS airports(code, name, south, north, west, east)
