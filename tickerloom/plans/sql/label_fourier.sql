-- Label method 3: the close, smoothed to 100 Fourier terms, rises next.
SELECT ticker, date, smooth_close, label FROM fourier_labels WHERE setting = 100
