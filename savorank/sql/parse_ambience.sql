, amb_entries AS (
    SELECT business_id, unnest(ks) AS ambience_key, unnest(vs) AS val, unnest(generate_series(1, len(ks))) AS pos
    FROM (SELECT business_id,
                 regexp_extract_all(attributes.Ambience, 'u?''([^'']*)''\s*:\s*(True|False|None)', 1) AS ks,
                 regexp_extract_all(attributes.Ambience, 'u?''([^'']*)''\s*:\s*(True|False|None)', 2) AS vs
          FROM venues
          WHERE coalesce(regexp_full_match(attributes.Ambience,
              '\{(\s*u?''[^'']*''\s*:\s*(True|False|None)\s*(,\s*u?''[^'']*''\s*:\s*(True|False|None)\s*)*|\s*)\}'), false))
)
SELECT business_id, ambience_key,
       CASE val WHEN 'True' THEN true WHEN 'False' THEN false END AS value
FROM amb_entries
QUALIFY row_number() OVER (PARTITION BY business_id, ambience_key ORDER BY pos DESC) = 1
