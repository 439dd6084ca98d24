"""Feature engineering: one module per source, plus the feature matrix that joins them."""
