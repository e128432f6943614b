SELECT 'clean_restaurants' AS "table", count(*) AS row_count FROM clean
UNION ALL SELECT 'ratings', count(*) FROM ratings
UNION ALL SELECT 'profiles', count(*) FROM profiles
