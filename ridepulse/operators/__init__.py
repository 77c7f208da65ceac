"""Analytics operators: plain ``DataFrame -> DataFrame`` functions over the ride tables."""
