"""Machine learning models for forecasting, classification and clustering."""
