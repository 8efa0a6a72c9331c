"""Feature encoding, learners, model persistence and model selection."""
