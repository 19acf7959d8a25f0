"""Reports on lists, products, revenue, sessions and users."""
