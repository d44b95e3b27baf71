"""Machine learning models for the catalog and click log, with distributed training and inference."""
