"""Jobs that refresh, maintain and export the published report."""
