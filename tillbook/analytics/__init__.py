"""Analytics for stores, parts, prices, purchasing, customers and orders."""
