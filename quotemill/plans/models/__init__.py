"""Statistical models of symbols: co-movement, forecasting, clustering and price error detection."""
