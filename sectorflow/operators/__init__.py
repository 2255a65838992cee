"""Analytics implemented as DataFrame transformations."""
