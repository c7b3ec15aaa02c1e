"""DataFrame operators for the warehouse layers, and the skew-resistant joins and scans they use."""
