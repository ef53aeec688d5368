"""Historical SMA, profit, RSI and volume analyses, and market-wide reports built from them."""
