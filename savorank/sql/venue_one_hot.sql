, levels AS (
    SELECT DISTINCT 'alcohol' AS attribute, attributes_Alcohol AS level FROM clean
    UNION
    SELECT DISTINCT 'noise_level', attributes_NoiseLevel FROM clean
)
SELECT c.business_id, l.attribute || '_' || l.level AS feature,
       CAST(CASE l.attribute WHEN 'alcohol' THEN c.attributes_Alcohol = l.level
                             ELSE c.attributes_NoiseLevel = l.level END AS INT) AS flag
FROM clean c, levels l
