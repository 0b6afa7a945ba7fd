"""Market data operators for trade processing, candle aggregation and candle analytics."""
