-- The match records that the ratings are made from.
SELECT * FROM match_records
