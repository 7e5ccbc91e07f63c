"""Order-stream analytics for a retailer, on Spark."""
