"""Models for ratings, forecasts, playing styles and recommendations."""
