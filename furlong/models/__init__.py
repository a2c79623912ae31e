"""Top-3 finish models on MLlib: features, encoding, boosting, calibration, tuning and explanation."""
