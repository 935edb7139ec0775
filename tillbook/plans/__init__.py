"""DataFrame plans that build the report and its components from the source tables."""
