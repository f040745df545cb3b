"""Column groups shared across modules."""

# Composite keys for a row of ticker history and for a ticker's membership in a universe.
TICKER_DATE_KEYS = ("ticker", "date")
MEMBER_KEYS = ("universe_id", "ticker")

OHLC = ("open", "high", "low", "close")
PRICE_COLUMNS = (*OHLC, "final_price")
BAR_MEASURES = (*PRICE_COLUMNS, "volume", "value", "trade_count")

# Maps each rate to the price column that it compares with the previous session's price.
PRICE_COLUMN_BY_RATE = {
    "high_rate": "high",
    "low_rate": "low",
    "open_rate": "open",
    "earning_rate": "close",
}
RATE_COLUMNS = tuple(PRICE_COLUMN_BY_RATE)

# Daily trading measures for individual and corporate investors, in source feed order.
FLOW_MEASURES = (
    "individual_buy_count",
    "corporate_buy_count",
    "individual_sell_count",
    "corporate_sell_count",
    "individual_buy_vol",
    "corporate_buy_vol",
    "individual_sell_vol",
    "corporate_sell_vol",
    "individual_buy_value",
    "corporate_buy_value",
    "individual_sell_value",
    "corporate_sell_value",
    "individual_buy_mean_price",
    "individual_sell_mean_price",
    "corporate_buy_mean_price",
    "corporate_sell_mean_price",
    "individual_ownership_change",
)

# Model features, in tensor order. Ownership change is excluded because it is the difference of two other measures.
FLOW_FEATURES = FLOW_MEASURES[:-1]
FEATURES = ("volume_rate", *RATE_COLUMNS, *FLOW_FEATURES)

ALIGNED_BAR_COLUMNS = (*TICKER_DATE_KEYS, "j_date", *BAR_MEASURES, "is_filled")
STOCK_FEATURE_COLUMNS = (
    *TICKER_DATE_KEYS,
    "j_date",
    *PRICE_COLUMNS,
    "volume",
    "is_filled",
    "prev_price",
    *RATE_COLUMNS,
    "volume_rate",
    "smooth_close",
    "label",
)
HISTORY_COLUMNS = (*STOCK_FEATURE_COLUMNS, *FLOW_MEASURES)
SIGNAL_BAR_COLUMNS = (*MEMBER_KEYS, "date", *OHLC, "volume", "signal")

# Ordering columns for deduplicating each landing log: keep the latest timestamp, breaking ties by highest id.
BAR_RECENCY_COLUMNS = ("fetched_at", "bar_id")
FLOW_RECENCY_COLUMNS = ("fetched_at", "flow_id")
INDEX_RECENCY_COLUMNS = ("fetched_at", "index_bar_id")
PREDICTION_RECENCY_COLUMNS = ("produced_at", "prediction_id")
SIGNAL_RECENCY_COLUMNS = ("written_at", "signal_id")
