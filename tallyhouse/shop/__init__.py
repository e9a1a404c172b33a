"""Shop domain: customers, products, stock, orders, order lines and payments."""
