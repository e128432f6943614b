SELECT business_id,
       CASE WHEN regexp_matches(attributes.Alcohol, '(?s)''.*''') THEN regexp_extract(attributes.Alcohol, '(?s)''(.*)''', 1) END AS alcohol,
       CASE WHEN regexp_matches(attributes.NoiseLevel, '(?s)''.*''') THEN regexp_extract(attributes.NoiseLevel, '(?s)''(.*)''', 1) END AS noise_level,
       CASE WHEN regexp_matches(attributes.WiFi, '(?s)''.*''') THEN regexp_extract(attributes.WiFi, '(?s)''(.*)''', 1) END AS wifi
FROM venues
