"""DataFrame transformations that build and analyze the order fact table."""
