"""Data-quality checks, encoders and repairs as DataFrame operators."""
