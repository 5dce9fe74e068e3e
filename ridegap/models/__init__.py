"""Fare, travel time and demand models. Fitting runs in Spark; only model parameters are collected to the driver."""
