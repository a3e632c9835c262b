"""Feature engineering and survival classifiers for ship passengers."""
