"""Primary model scoring, and the meta-model that filters the primary model's predictions."""
