-- The exported files hold the aligned bars unchanged.
SELECT * FROM ingest_price_bars
