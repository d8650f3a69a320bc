"""Column-level helpers: time conversions, labels and numeric guards."""
