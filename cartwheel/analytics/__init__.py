"""Reports over staged events. Each takes a DataFrame with the silver table's schema."""
