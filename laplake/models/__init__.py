"""Features and models for predicting lap times and describing driving styles."""
