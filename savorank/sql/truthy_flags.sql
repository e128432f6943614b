SELECT business_id,
       CAST(coalesce(length(attributes_GoodForKids) > 0, false) AS INT) AS attributes_GoodForKids,
       CAST(coalesce(length(attributes_BusinessAcceptsCreditCards) > 0, false) AS INT) AS attributes_BusinessAcceptsCreditCards,
       CAST(coalesce(length(attributes_RestaurantsReservations) > 0, false) AS INT) AS attributes_RestaurantsReservations,
       CASE WHEN len(regexp_extract_all(attributes_Ambience, 'u?''romantic''\s*:\s*(True|False|None)', 1)) = 0 THEN 1 WHEN regexp_extract_all(attributes_Ambience, 'u?''romantic''\s*:\s*(True|False|None)', 1)[-1] = 'True' THEN 1 ELSE 0 END AS romantic,
       CASE WHEN len(regexp_extract_all(attributes_Ambience, 'u?''intimate''\s*:\s*(True|False|None)', 1)) = 0 THEN 1 WHEN regexp_extract_all(attributes_Ambience, 'u?''intimate''\s*:\s*(True|False|None)', 1)[-1] = 'True' THEN 1 ELSE 0 END AS intimate,
       CASE WHEN len(regexp_extract_all(attributes_Ambience, 'u?''classy''\s*:\s*(True|False|None)', 1)) = 0 THEN 1 WHEN regexp_extract_all(attributes_Ambience, 'u?''classy''\s*:\s*(True|False|None)', 1)[-1] = 'True' THEN 1 ELSE 0 END AS classy,
       CASE WHEN len(regexp_extract_all(attributes_Ambience, 'u?''hipster''\s*:\s*(True|False|None)', 1)) = 0 THEN 1 WHEN regexp_extract_all(attributes_Ambience, 'u?''hipster''\s*:\s*(True|False|None)', 1)[-1] = 'True' THEN 1 ELSE 0 END AS hipster,
       CASE WHEN len(regexp_extract_all(attributes_Ambience, 'u?''divey''\s*:\s*(True|False|None)', 1)) = 0 THEN 1 WHEN regexp_extract_all(attributes_Ambience, 'u?''divey''\s*:\s*(True|False|None)', 1)[-1] = 'True' THEN 1 ELSE 0 END AS divey,
       CASE WHEN len(regexp_extract_all(attributes_Ambience, 'u?''touristy''\s*:\s*(True|False|None)', 1)) = 0 THEN 1 WHEN regexp_extract_all(attributes_Ambience, 'u?''touristy''\s*:\s*(True|False|None)', 1)[-1] = 'True' THEN 1 ELSE 0 END AS touristy,
       CASE WHEN len(regexp_extract_all(attributes_Ambience, 'u?''trendy''\s*:\s*(True|False|None)', 1)) = 0 THEN 1 WHEN regexp_extract_all(attributes_Ambience, 'u?''trendy''\s*:\s*(True|False|None)', 1)[-1] = 'True' THEN 1 ELSE 0 END AS trendy,
       CASE WHEN len(regexp_extract_all(attributes_Ambience, 'u?''upscale''\s*:\s*(True|False|None)', 1)) = 0 THEN 1 WHEN regexp_extract_all(attributes_Ambience, 'u?''upscale''\s*:\s*(True|False|None)', 1)[-1] = 'True' THEN 1 ELSE 0 END AS upscale,
       CASE WHEN len(regexp_extract_all(attributes_Ambience, 'u?''casual''\s*:\s*(True|False|None)', 1)) = 0 THEN 1 WHEN regexp_extract_all(attributes_Ambience, 'u?''casual''\s*:\s*(True|False|None)', 1)[-1] = 'True' THEN 1 ELSE 0 END AS casual
FROM wellformed WHERE amb_ok
