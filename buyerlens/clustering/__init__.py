"""Fitting, evaluating and naming segmentations of the scaled customer matrix."""
