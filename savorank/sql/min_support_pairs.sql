SELECT * FROM pairs
WHERE user_id IN (SELECT user_id FROM pairs GROUP BY user_id HAVING count(*) > 5)
  AND business_id IN (SELECT business_id FROM pairs GROUP BY business_id HAVING count(*) > 5)
