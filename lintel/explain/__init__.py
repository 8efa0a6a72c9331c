"""LLM explanations of predictions: prompt building, PII checks, response generation and validation."""
