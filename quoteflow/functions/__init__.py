"""Column-level functions: strict JSON reading, encoding and stamping."""
