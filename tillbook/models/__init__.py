"""Models trained on order history. Each trains only on data available before its cutoff date."""
