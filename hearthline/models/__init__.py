"""Statistical methods for the linked data: calibration, resampling, imputation, matching and model fitting."""
