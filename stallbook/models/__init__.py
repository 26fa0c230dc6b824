"""Models trained on the seller's historical data."""
