"""Fitting, tuning, applying and explaining the purchase classifier."""
