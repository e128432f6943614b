, noise_means AS (
    SELECT c.attributes_NoiseLevel AS noise_level, avg(d.label) AS encoded
    FROM dated d JOIN clean c ON c.business_id = d.business_id
    WHERE d.split = 'train1' GROUP BY c.attributes_NoiseLevel
)
SELECT c.business_id, c.attributes_NoiseLevel AS noise_level, m.encoded
FROM clean c LEFT JOIN noise_means m ON m.noise_level = c.attributes_NoiseLevel
