SELECT * FROM (VALUES ('VFR', 1), ('MVFR', 2), ('IFR', 3), ('LIFR', 4)) AS ranks(category, severity)
