"""DataFrame operators: cleaning, profiling, splitting, encoding, training, metrics, tuning."""
