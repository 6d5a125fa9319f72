"""Analytics on customers, products, baskets and catalog history."""
