"""Customer, product, basket, inventory and store analytics."""
