"""Analytics beyond the data marts, implemented as DataFrame transformations."""
