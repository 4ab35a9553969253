"""Prediction, estimation and segmentation models trained on warehouse data.

Predictive jobs train on data before a cutoff and score data after it, so each run is also a backtest.
"""
