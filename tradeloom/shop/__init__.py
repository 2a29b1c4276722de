"""Shop analytics (TWD): sales, products, customers, advertising and governed metrics."""
