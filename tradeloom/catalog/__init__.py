"""External product feeds and the product master built from them."""
