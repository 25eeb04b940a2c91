"""Business reports on sales, customers, products and returns."""
