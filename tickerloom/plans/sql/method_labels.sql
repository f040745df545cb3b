-- The labels of all four methods, one below the other.
SELECT ticker, date, 0 AS method, label FROM label_next_return
UNION ALL SELECT ticker, date, 1, label FROM stock_labels
UNION ALL SELECT ticker, date, 2, label FROM label_forward_return
UNION ALL SELECT ticker, date, 3, label FROM label_fourier
