"""Models for early warning, forecasting, value-added analysis, reweighting and clustering."""
