SELECT * FROM recs
