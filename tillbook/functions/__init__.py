"""Column expressions for the business rules: codes, prices, money and dates."""
