"""Models for imputing missing source values and scoring anomalies."""
