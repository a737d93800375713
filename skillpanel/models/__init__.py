"""Statistical models: wage regressions, imputation, forecasts and latent structure."""
