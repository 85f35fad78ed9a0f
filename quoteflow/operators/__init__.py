"""DataFrame operators: arrival batches, sliding windows, moving averages,
the suffix rule join and order firing."""
