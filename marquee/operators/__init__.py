"""DataFrame operators: cleaning, analytics, data-quality checks and sketches."""
