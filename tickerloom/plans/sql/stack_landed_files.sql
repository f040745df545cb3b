-- The accepted lines of all CSV files as typed bars.
SELECT file_name[:-5] AS ticker, cells[1]::DATE AS date, cells[2]::DOUBLE AS open, cells[3]::DOUBLE AS high,
       cells[4]::DOUBLE AS low, cells[5]::DOUBLE AS close, cells[6]::DOUBLE AS final_price,
       cells[7]::BIGINT AS volume, cells[8] AS name
FROM csv_bars
WHERE is_accepted
