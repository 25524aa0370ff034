"""Reports on delivery orders, their customers and related support activity."""
