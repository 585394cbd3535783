-- Bill rows with whole-row duplicates removed.
SELECT DISTINCT * FROM bill_snapshot
