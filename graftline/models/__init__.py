"""Statistical and machine learning models trained on the stored tables."""
