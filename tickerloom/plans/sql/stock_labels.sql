-- The default label of each ticker and session.
SELECT ticker, date, label FROM moving_average_labels WHERE setting = 7
