"""Machine learning models. Feature engineering (DataFrame operators) and training (Spark ML) are fully distributed."""
