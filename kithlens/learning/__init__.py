"""Machine learning jobs trained on the network and evaluated on held-out data."""
