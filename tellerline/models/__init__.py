"""Machine learning operators that build features by aggregation and fit models with MLlib."""
